SELECT date_integration,
    CASE WHEN version_no = 1 THEN 'new' WHEN version_no > 1 THEN 'changed' ELSE 'unchanged' END AS change,
    count(*) AS tracks
FROM track_per_load LEFT JOIN price_versions USING (track_id, date_integration) GROUP BY ALL
