"""Standard reports on departments, courses, students and weeks.

Reports treat null as a separate group. When selecting the top row, a null measure ranks highest and ties are broken
by the smallest group key, nulls last. Each report accepts partial aggregates of the columns it uses in place of
the raw log.
"""
