WITH race_counts AS (
    SELECT school_id, race, count(*) AS n, sum(count(*)) OVER (PARTITION BY race) AS overall
    FROM unique_records
    WHERE race IS NOT NULL
    GROUP BY school_id, race
), goout_counts AS (
    SELECT school_id, goout, count(*) AS n, sum(count(*)) OVER (PARTITION BY goout) AS overall
    FROM unique_records
    WHERE goout IS NOT NULL
    GROUP BY school_id, goout
), filled AS (
    SELECT *,
           coalesce(
               race,
               (SELECT first(race ORDER BY n DESC, race)
                FROM race_counts c WHERE c.school_id = r.school_id),
               (SELECT first(race ORDER BY overall DESC, race) FROM race_counts)
           ) AS new_race,
           coalesce(
               goout,
               (SELECT first(goout ORDER BY n DESC, goout)
                FROM goout_counts c WHERE c.school_id = r.school_id),
               (SELECT first(goout ORDER BY overall DESC, goout) FROM goout_counts)
           ) AS new_goout,
           coalesce(
               attendancerate,
               if(school_id IS NULL, NULL, median(attendancerate) OVER (PARTITION BY school_id)),
               median(attendancerate) OVER ()
           ) AS new_attendance
    FROM unique_records r
)
SELECT record_id, school_id, new_race AS race, new_goout AS goout,
       new_attendance AS attendancerate, gpa,
       (filled.race IS DISTINCT FROM new_race)::INTEGER
           + (filled.goout IS DISTINCT FROM new_goout)::INTEGER
           + (filled.attendancerate IS DISTINCT FROM new_attendance)::INTEGER AS filled_count
FROM filled
