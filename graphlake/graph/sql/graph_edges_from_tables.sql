-- uses: links
SELECT src, dst, base64(name) AS label, perms FROM links
