"""Dashboard datasets and additional revenue and demand analyses.

Reports with a ``trips`` parameter take fact rows. The others take aggregates at the report's grain
or finer, so they can be served from a stored KPI table without scanning the fact table.
"""
