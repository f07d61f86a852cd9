-- uses: head_roots, tree_files
SELECT origin, array_to_string(names, '2f') AS path, target AS sha1_git, perms
FROM head_roots JOIN tree_files USING (root)
