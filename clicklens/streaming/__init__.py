"""Structured Streaming jobs over the ad-click topic.

Every job reads the topic with a declared schema, drops redelivered records,
keeps its running state in Spark's checkpointed state store and adds absolute
values to its result store with every micro-batch, so a stopped job restarts
from its checkpoint without lost or doubled counts.
"""
