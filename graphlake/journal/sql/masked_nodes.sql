SELECT DISTINCT line AS node_id FROM list_lines WHERE list_name = 'masked'
