WITH judged AS ${judged_events}
FROM ${minutes_of_judged}
