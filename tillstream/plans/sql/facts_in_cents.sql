-- Building block: the facts with their amount in cents.
SELECT *, round(order_amount * 100)::BIGINT AS cents FROM fact_events
