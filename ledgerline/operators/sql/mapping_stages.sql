-- Greedy keyword mapping of header cells to the six fields, one column per field.
, field_rules AS (
    SELECT * FROM (VALUES
        (1, 'date', ['date', 'call date', 'invoice date', 'service date', 'job date', 'start date', 'year-month', 'month', 'period']),
        (2, 'language', ['language', 'lang', 'source language', 'target language']),
        (3, 'minutes', ['duration', 'minutes', 'min', 'qty', 'quantity', 'billable time', 'connect time (minutes:seconds)', 'minuteswithtpd']),
        (4, 'charge', ['total charge', 'amount', 'total', 'line total', 'extended price', 'chargeswithtpd', 'charges', 'cost', 'total cost']),
        (5, 'rate', ['rate', 'unit price', 'price']),
        (6, 'modality', ['service line', 'service type', 'modality', 'product'])
    ) AS r(fi, field, kw)
),
cleaned AS (
    SELECT file_path, sheet, h, pos, replace(replace(lower(trim(h, E' \t\n\r\f\x0B')), E'\n', ' '), '.', '') AS c
    FROM header_cells
),
greedy AS (
    WITH RECURSIVE steps(file_path, sheet, fi, taken, picks) AS (
        SELECT DISTINCT file_path, sheet, 0, CAST([] AS BIGINT[]),
               CAST([] AS STRUCT(field VARCHAR, h VARCHAR)[]) FROM cleaned
        UNION ALL
        SELECT s.file_path, s.sheet, s.fi + 1,
               CASE WHEN p.pos IS NULL THEN s.taken ELSE list_append(s.taken, p.pos) END,
               CASE WHEN p.pos IS NULL THEN s.picks ELSE list_append(s.picks, {'field': f.field, 'h': p.h}) END
        FROM steps s JOIN field_rules f ON f.fi = s.fi + 1
        LEFT JOIN LATERAL (
            SELECT c.pos, c.h FROM cleaned c
            WHERE c.file_path = s.file_path AND c.sheet = s.sheet AND NOT list_contains(s.taken, c.pos)
              AND (list_contains(f.kw, c.c) OR len(list_filter(f.kw, lambda k: contains(c.c, k))) > 0)
            ORDER BY CASE WHEN list_contains(f.kw, c.c) THEN 0 ELSE 1 END, c.pos LIMIT 1
        ) p ON true
    )
    SELECT * FROM steps WHERE fi = 6
),
minutes_fix AS (
    SELECT g.file_path, g.sheet, g.picks, g.taken,
           CASE WHEN len(list_filter(g.picks, lambda x: x.field = 'minutes')) > 0 THEN NULL
                ELSE coalesce(
                    (SELECT c.h FROM cleaned c WHERE c.file_path = g.file_path AND c.sheet = g.sheet
                       AND NOT list_contains(g.taken, c.pos) AND contains(c.c, 'connect') AND contains(c.c, 'time')
                     ORDER BY c.pos LIMIT 1),
                    (SELECT c.h FROM cleaned c WHERE c.file_path = g.file_path AND c.sheet = g.sheet
                       AND NOT list_contains(g.taken, c.pos) AND contains(c.c, 'min billed')
                     ORDER BY c.pos LIMIT 1)) END AS extra_minutes
    FROM greedy g
),
charge_fix AS (
    SELECT m.*,
           CASE WHEN len(list_filter(m.picks, lambda x: x.field = 'charge')) > 0 THEN NULL
                ELSE (SELECT c.h FROM cleaned c WHERE c.file_path = m.file_path AND c.sheet = m.sheet
                        AND NOT list_contains(m.taken, c.pos)
                        AND (m.extra_minutes IS NULL OR c.h <> m.extra_minutes)
                        AND contains(c.c, 'charges')
                      ORDER BY c.pos LIMIT 1) END AS extra_charge
    FROM minutes_fix m
),
mapped AS (
    SELECT file_path, sheet, x.field AS field, x.h AS column_name
    FROM charge_fix, unnest(picks) AS u(x)
    UNION ALL SELECT file_path, sheet, 'minutes', extra_minutes FROM charge_fix WHERE extra_minutes IS NOT NULL
    UNION ALL SELECT file_path, sheet, 'charge', extra_charge FROM charge_fix WHERE extra_charge IS NOT NULL
),
sheet_maps AS (
    SELECT s.file_path, s.sheet, map_from_entries(list({'key': m.field, 'value': m.column_name})
                                                  FILTER (WHERE m.field IS NOT NULL)) AS mapping
    FROM selected s LEFT JOIN mapped m ON m.file_path = s.file_path AND m.sheet = s.sheet
    GROUP BY s.file_path, s.sheet
)
