"""Transform journal messages into clean objects and table rows.

``bounds`` pins the offset ranges to read, ``screening`` decodes, validates and masks the messages,
``staging`` deduplicates them, ``repair`` fixes recoverable errors, and ``rows`` projects objects
onto tables and edges.
"""
