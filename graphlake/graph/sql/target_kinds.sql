SELECT * FROM (VALUES
    ('branch', 'snapshot', 'snp'), ('branch', 'release', 'rel'), ('branch', 'revision', 'rev'),
    ('branch', 'directory', 'dir'), ('branch', 'content', 'cnt'),
    ('entry', 'file', 'cnt'), ('entry', 'dir', 'dir'), ('entry', 'rev', 'rev')
) AS kinds(used_by, type_name, kind)
