SELECT cohort, trunc(round(100.5 - avg(100 * ab_queue_size / (1 + ab_cache_size)), 9))::BIGINT AS sync_percent
FROM (VALUES ('overall (all non deleted)', true), ('non-disabled (defcon <> 80)', false)) cohorts (cohort, takes_all)
LEFT JOIN hostmain ON deleted = 0 AND last_poll_date > '2024-01-28' AND ab_cache_size <> -1
    AND (takes_all OR defcon_code <> 80)
GROUP BY cohort
