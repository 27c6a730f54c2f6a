"""The 18 reporting marts, three for each of six subject areas.

Every mart counts all sales, including duplicates and returns. Null or unmatched ids produce null
names, which are aggregated as their own group so that no revenue is dropped.
"""
