"""Fake `bson` package for tests."""


class ObjectId(str):
    pass
