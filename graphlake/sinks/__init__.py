"""Writers: ORC tables, graph text files, pluggable export formats, CSV and the SQL catalog."""
