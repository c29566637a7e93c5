-- include: line_stages, recon_stages
SELECT file_path, sheet, vendor_key, label_pos, cell_offset, amount, summary_sheet FROM cands
