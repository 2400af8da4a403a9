sum(total_amount) AS revenue, count(order_id) AS order_count, avg(total_amount) AS avg_order_value,
sum(quantity)::BIGINT AS units_sold
