"""Replay the load jobs against exported historical data.

A replay splits a feed's history into two batches at a cutover time, runs a job on them and returns
what the job wrote. It uses a scratch warehouse with separate table names, so a job change can be
tested on real data, including an incremental run, before it touches production tables.
"""
