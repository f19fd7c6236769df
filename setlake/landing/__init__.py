"""File monitoring and parsing across multiple landing zones.

This package operates on a DataFrame of files with ``path``, ``size_bytes``, ``modified_at`` and
``content`` columns, as returned by ``setlake.sources.landing_zone.list_files``. Paths have the form
``root/source/dataset/yyyy/mm/dd/file``, where the root identifies the landing zone.
"""
