"""Historical analysis across multiple listings of a file share.

A *pass* is one scan of the share. It writes its rows, the *snapshot*, to ``entries`` and a
completion marker to ``markers``. A snapshot is *usable* if it has a marker and a valid file.

Entries are aggregated to one row per key and snapshot before any window is applied, so a window
partition never has more rows than there are passes, however often a product, folder or file occurs.
"""
