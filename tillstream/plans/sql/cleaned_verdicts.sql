-- Building block: the verdicts on a relation `sent`, with the freely spelled fields cleaned.
SELECT * REPLACE (
    lower(trim(customer_email, ' ')) AS customer_email,
    lower(trim(category, ' ')) AS category,
    lower(trim(sales_channel, ' ')) AS sales_channel
)
FROM ${verdicts_on_sent}
