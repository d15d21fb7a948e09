SELECT dataset, line FROM raw_lines
