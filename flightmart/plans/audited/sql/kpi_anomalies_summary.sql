SELECT issue, count(*) AS count
FROM ${anomaly_log}
GROUP BY issue
ORDER BY count DESC, issue
