-- Per stored date: symbols with a bar and how many pass each rule and all.
SELECT dt, count(*) AS symbols,
       count(*) FILTER (WHERE r1) AS r1, count(*) FILTER (WHERE r2) AS r2,
       count(*) FILTER (WHERE r3) AS r3, count(*) FILTER (WHERE r4) AS r4,
       count(*) FILTER (WHERE r5) AS r5, count(*) FILTER (WHERE r6) AS r6,
       count(*) FILTER (WHERE r7) AS r7, count(*) FILTER (WHERE r8) AS r8,
       count(*) FILTER (WHERE passed) AS passed
FROM (@@_history_flags@@) x GROUP BY dt
