-- include: line_stages
SELECT n, mean_rate, std_rate FROM stats
