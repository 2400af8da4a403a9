{{merged_order_lines}}
