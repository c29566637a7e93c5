-- include: line_stages, recon_stages
SELECT vendor_key, billed FROM billed
