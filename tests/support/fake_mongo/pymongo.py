"""Fake `pymongo` package for tests. The URI is the path to a JSON file that stores a single collection."""

import fcntl
import json
from collections import namedtuple

DeleteOne = namedtuple("DeleteOne", "filter")
UpdateOne = namedtuple("UpdateOne", "filter update upsert")


class MongoClient:
    def __init__(self, uri):
        self.path = uri

    def __enter__(self):
        self.file = open(self.path, "r+")
        fcntl.flock(self.file, fcntl.LOCK_EX)
        self.documents = {
            document["_id"]: document for document in json.load(self.file)
        }
        return self

    def __exit__(self, *exc_info):
        with self.file:
            self.file.seek(0)
            json.dump(list(self.documents.values()), self.file)
            self.file.truncate()

    def __getitem__(self, name):
        return self

    def find(self, query, projection):
        for document in self.documents.values():
            if all(
                document.get(name) in condition["$in"]
                for name, condition in query.items()
            ):
                yield {name: document[name] for name in projection}

    def find_one(self, query, projection, sort):
        assert sort == [("_id", -1)]
        return max(
            self.find(query, projection),
            key=lambda document: document["_id"],
            default=None,
        )

    def bulk_write(self, requests, ordered):
        for request in requests:
            doc_id = request.filter["_id"]
            if isinstance(request, DeleteOne):
                self.documents.pop(doc_id, None)
            elif request.upsert or doc_id in self.documents:
                self.documents.setdefault(doc_id, dict(request.filter)).update(
                    request.update["$set"]
                )
