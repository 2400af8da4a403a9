SELECT *, {{event_time}} AS event_time, event_time::DATE AS order_date FROM silver_orders
