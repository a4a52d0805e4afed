-- Year and month boundaries around each backup's finish.
SELECT DISTINCT server_id, backup_set_id,
       make_date(year(finished), 1, 1) AS year_first,
       make_date(year(finished), 12, 31) AS year_last,
       make_date(year(finished), month(finished), 1) AS month_first,
       last_day(finished - INTERVAL 1 MONTH) + TIME '23:59:59' AS previous_month_end,
       last_day(finished) + TIME '23:59:59' AS month_end,
       last_day(finished + INTERVAL 1 MONTH) + TIME '23:59:59' AS next_month_end
FROM (SELECT *, backup_finish_date AS finished FROM backup_sets)
