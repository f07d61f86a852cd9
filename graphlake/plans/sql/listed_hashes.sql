SELECT DISTINCT split(line, ':')[4] AS hash FROM list_lines WHERE list_name = 'subset'
