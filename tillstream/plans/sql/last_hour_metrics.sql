-- Building block: the current metrics of the minutes that ended in the period's last hour or later.
FROM ${metrics_in_cents} WHERE window_end >= TIMESTAMPTZ '2025-03-30 23:00:00+00'
