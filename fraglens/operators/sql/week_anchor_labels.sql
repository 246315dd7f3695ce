-- Each download day with its anchor Monday and ISO week label.
SELECT day,
       CAST(date_trunc('week', day) AS DATE) AS snapshot_week,
       CAST(isoyear(date_trunc('week', day)) AS VARCHAR) || '-W' || lpad(CAST(week(date_trunc('week', day)) AS VARCHAR), 2, '0')
           AS week_label,
       '0.5.0' AS methodology_version
FROM (SELECT DISTINCT day FROM daily_downloads)
