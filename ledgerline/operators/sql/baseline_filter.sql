-- include: line_stages
SELECT * FROM base WHERE Vendor = 'Meridian'
