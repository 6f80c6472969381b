"""Stub for the live API, mounted as an HTTP session adapter so that no sockets are opened."""

import io
import json
import os
import sys
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import requests
from pyspark import TaskContext, cloudpickle

from playlog.sources.service import HttpService

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy key for tests, not a real credential.
API_KEY = "not-a-real-key"


class _Adapter(requests.adapters.BaseAdapter):
    def __init__(self, responses_by_key: dict, log_folder: Path):
        super().__init__()
        self._script = {
            request_key: iter(responses)
            for request_key, responses in responses_by_key.items()
        }
        self._log_folder = log_folder

    def send(self, request, **_options):
        params = dict(parse_qsl(urlsplit(request.url).query, keep_blank_values=True))
        with (self._log_folder / str(os.getpid())).open("a") as log_file:
            task_context = TaskContext.get()
            print(
                json.dumps(
                    {
                        **params,
                        "stage": task_context.stageId(),
                        "task": task_context.partitionId(),
                    }
                ),
                file=log_file,
            )
        request_key = (
            params["artist"]
            if "artist" in params
            else (params["user"], int(params["page"]))
        )
        status, body = next(self._script.get(request_key, iter(())), (404, ""))
        if status is None:
            raise requests.Timeout(request.url)
        response = requests.Response()
        response.status_code, response.raw, response.request = (
            status,
            io.BytesIO(body.encode()),
            request,
        )
        return response

    def close(self):
        pass


def _new_session(responses_by_key: dict, log_folder: Path) -> requests.Session:
    session = requests.Session()
    session.mount("https://", _Adapter(responses_by_key, log_folder))
    return session


class StubService:
    """Returns canned responses and logs each request.

    `responses_by_key` maps an artist name or a (user, page) tuple to a sequence of (status, body) pairs.
    A status of None raises a timeout. Requests with no matching response left get a 404.
    """

    def __init__(self, folder: Path, responses_by_key: dict, **options):
        self._log_folder = folder / "requests"
        self._log_folder.mkdir(exist_ok=True)
        self.service = HttpService(
            url="https://music.example/api",
            api_key=API_KEY,
            retry_delay=0,
            new_session=partial(_new_session, responses_by_key, self._log_folder),
            **options,
        )

    def requests(self) -> list[dict]:
        """Return the query parameters of each logged request, with the ``stage`` and ``task`` that sent it."""
        lines = "".join(
            log_file.read_text() for log_file in self._log_folder.iterdir()
        ).splitlines()
        return [json.loads(line) for line in lines]
