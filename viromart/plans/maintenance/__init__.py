"""Jobs that create, modify or export the warehouse tables.

Jobs that modify a warehouse publish a new version of it, or publish to ``output`` if one is given.
A plain folder of tables is treated as read-only; see ``Warehouse.draft``.
"""
