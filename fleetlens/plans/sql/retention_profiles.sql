-- uses: prune_verdicts
SELECT time_name, 'summary' AS section, CASE WHEN doomed THEN 'DELETE' ELSE 'KEEP' END AS label,
       count(*) AS row_count, NULL::TIMESTAMP AS moment
FROM prune_verdicts
GROUP BY 1, 3
UNION ALL
SELECT time_name, 'daily', strftime(moment, '%Y/%m/%d'), count(*), NULL FROM prune_verdicts GROUP BY 1, 3
UNION ALL
SELECT time_name, 'extremes', unnest(['Max ', 'Min ']) || time_name, NULL, unnest([max(moment), min(moment)])
FROM (SELECT unnest(['date_deleted', 'date_zero_file_count', 'date_created']) AS time_name)
LEFT JOIN prune_verdicts USING (time_name)
GROUP BY time_name
