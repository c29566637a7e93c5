-- include: line_stages, pvm_stages
SELECT * FROM pvm
