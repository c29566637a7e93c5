-- Sheet rows as header -> cell maps, joined with their mapping; the mapped cells as columns.
, sheet_row_maps AS (
    SELECT d.file_path, d.sheet, d.line_no,
           map_from_entries(list({'key': d.column_name, 'value': d.value} ORDER BY d.pos)) AS raw
    FROM data_cells d GROUP BY d.file_path, d.sheet, d.line_no
),
mapped_rows AS (
    SELECT r.file_path, r.sheet, r.line_no, r.raw, m.mapping,
           CASE WHEN m.mapping['date'] IS NOT NULL THEN r.raw[m.mapping['date']] END AS date_cell,
           CASE WHEN m.mapping['language'] IS NOT NULL THEN r.raw[m.mapping['language']] END AS language_cell,
           CASE WHEN m.mapping['minutes'] IS NOT NULL THEN r.raw[m.mapping['minutes']] END AS minutes_cell,
           CASE WHEN m.mapping['charge'] IS NOT NULL THEN r.raw[m.mapping['charge']] END AS charge_cell,
           CASE WHEN m.mapping['modality'] IS NOT NULL THEN r.raw[m.mapping['modality']] END AS modality_cell
    FROM sheet_row_maps r JOIN sheet_maps m USING (file_path, sheet)
)
