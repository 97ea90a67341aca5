SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, event_id, order_id, order_amount
FROM ${parse_messages}
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, topic, kafka_partition, kafka_offset) = 1
