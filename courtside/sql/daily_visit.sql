-- Daily visit report for one day of the click log.
-- Per session of day ${date}: hit count and greatest guid; then per day page views (pv),
-- unique visitors (uv), sessions with two or more hits (second_num) and sessions.
-- ${hour} limits the report to one hour of the day; a null hour keeps all hours.
-- The result replaces partition date = ${date} of the report table, other dates stay.
INSERT OVERWRITE TABLE IDENTIFIER(${table}) PARTITION (date = ${date})
SELECT CAST(sum(hits) AS BIGINT) AS pv,
       count(DISTINCT guid) AS uv,
       count_if(hits >= 2) AS second_num,
       count(1) AS session_num
FROM (
  SELECT ds, session_id, max(guid) AS guid, count(1) AS hits
  FROM {track_log}
  WHERE ds = ${date}
    AND (${hour} IS NULL OR hour = ${hour})
    AND url IS NOT NULL AND length(url) > 0
  GROUP BY ds, session_id
) AS sessions
GROUP BY ds
