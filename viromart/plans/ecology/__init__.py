"""Virome composition, diversity and similarity jobs.

Unless stated otherwise, jobs use detections: fact rows with sufficient coverage and positive RPKM.
"""
