-- Building block: the raw events, cleaned and judged.
WITH sent AS (FROM sale_events)
FROM ${cleaned_verdicts}
