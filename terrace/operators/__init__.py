"""Reusable table operators: functions from DataFrames to DataFrames.

``bronze`` types and validates landed records, ``vault`` builds hubs, links and satellites,
``star`` assigns dense surrogate ids and attaches dimensions, ``history`` keeps type 1 and
type 2 history, ``quality`` evaluates checks and declared rules, ``audit`` reads and writes
the run log, and ``transforms`` renames, stamps and derives columns.
"""
