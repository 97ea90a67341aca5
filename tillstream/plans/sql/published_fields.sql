-- What a consumer reads from the published events, without the payload, whose spelling is free.
SELECT
    order_id AS message_key, 17 AS key_count,
    event_id, event_time, customer_email, category, quantity, order_amount, is_test_event
FROM sale_events
