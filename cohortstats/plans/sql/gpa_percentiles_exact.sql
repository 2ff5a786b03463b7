WITH groups AS (
    SELECT romantic, race, list(gpa ORDER BY gpa) AS sorted
    FROM student_records
    WHERE gpa IS NOT NULL
    GROUP BY romantic, race
), neighbours AS (
    SELECT romantic, race, pct, len(sorted) AS value_count,
           (len(sorted) - 1) * pct % 100 / 100 AS fraction,
           sorted[(len(sorted) - 1) * pct // 100 + 1] AS low,
           sorted[(len(sorted) - 1) * pct // 100 + 2] AS high
    FROM groups, (SELECT unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS pct)
)
SELECT romantic, race, pct, value_count,
       if(fraction = 0, low, low * (1 - fraction) + high * fraction) AS gpa_value
FROM neighbours
