-- uses: export_publish_and_register, export_persons
FROM export_publish_and_register UNION ALL SELECT 'person', count(*) FROM export_persons
