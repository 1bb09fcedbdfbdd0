"""Classifiers that train on and score distributed tables.

A classifier is a function from ``TrainRows`` to a ``Model``. ``lineup`` lists the thirteen compared
in the study. MLlib fits those it supports at scale; the rest are implemented as Spark jobs whose
tasks compute with NumPy.
"""
