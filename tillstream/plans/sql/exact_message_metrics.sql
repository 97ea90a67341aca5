-- The minute metrics of the whole topic, with the true number of customers that a stream estimates.
WITH judged AS ${judged_messages}
FROM ${minutes_of_judged}
