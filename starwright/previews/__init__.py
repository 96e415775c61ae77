"""Dry runs that preview the output of individual load steps over full tables, without writing anything.

Previews call the same code as the loads, so they help isolate the step that produced an incorrect value.
"""
