-- Cost text with everything but digits and points deleted, read as a number.
SELECT row_id, activity_cost,
    CASE WHEN regexp_full_match(regexp_replace(activity_cost, '[^0-9.]', '', 'g'), '[0-9]+[.]?[0-9]*|[.][0-9]+')
         THEN CAST(regexp_replace(activity_cost, '[^0-9.]', '', 'g') AS DOUBLE) END AS cost
FROM activity_rows
