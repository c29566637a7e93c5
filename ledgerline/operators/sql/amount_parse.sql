-- Parsed numbers of the minutes, charge and rate cells (distinct texts).
, amount_texts AS (
    SELECT DISTINCT text FROM (
        SELECT minutes_cell AS text FROM mapped_rows
        UNION ALL SELECT charge_cell FROM mapped_rows
        UNION ALL SELECT CASE WHEN mapping['rate'] IS NOT NULL THEN raw[mapping['rate']] END FROM mapped_rows)
    WHERE text IS NOT NULL
),
amount_s AS (
    SELECT text, trim(replace(replace(replace(text, '$', ''), ',', ''), 'min', ''), E' \t\n\r\f\x0B') AS s
    FROM amount_texts
),
amount_parts AS (
    SELECT text, s, string_split(s, ':') AS parts,
           list_transform(string_split(s, ':'), lambda p: CASE
               WHEN regexp_full_match(trim(p, E' \t\n\r\f\x0B'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               THEN CAST(trim(p, E' \t\n\r\f\x0B') AS DOUBLE) END) AS nums
    FROM amount_s
),
parsed_amounts AS (
    SELECT text,
           CASE
             WHEN contains(s, ':') AND len(parts) = 2 THEN coalesce(nums[1] + nums[2] / 60.0, 0.0)
             WHEN contains(s, ':') AND len(parts) = 3 THEN coalesce(nums[1] * 60.0 + nums[2] + nums[3] / 60.0, 0.0)
             WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE)
             ELSE 0.0
           END AS value
    FROM amount_parts
)
