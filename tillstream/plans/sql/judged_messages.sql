-- Building block: the messages, parsed, cleaned and judged.
WITH sent AS ${parse_messages}
FROM ${cleaned_verdicts}
