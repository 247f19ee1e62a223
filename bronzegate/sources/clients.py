"""Single requests to the two services, with their retry rules. This runs inside tasks.

The clients ask through functions of the caller, and so know no address and no secret. A request
function returns the HTTP status and the body; any error that it or the credentials function
raises is a failed try with status 0, and is kept with its type and message.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from time import sleep, time
from typing import Any, NamedTuple

TIMEOUT_STATUS = 0
AUTH_FAILURE_STATUSES = (401, 403)

_NOT_JSON = object()
_NOT_JSON_ERROR = ("not_json", "the body is not JSON")


@dataclass(frozen=True)
class Request:
    """What to ask for. ``context`` holds the columns of the row that asked, such as its account."""

    route: str
    parameters: dict[str, Any]
    token: str = field(repr=False)
    attempt: int
    context: Mapping[str, Any]


class Exchange(NamedTuple):
    """One request. ``cause`` is why it failed: ``raised``, ``bad_status``, ``not_json`` or ``no_array``."""

    attempt: int
    status: int
    requested_at: datetime
    received_at: datetime
    body: str
    after_renewal: bool
    cause: str | None
    error: str | None


def _parse_json(body: str) -> Any:
    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(body, parse_constant=refuse, parse_int=str)
    except (ValueError, RecursionError):
        return _NOT_JSON


@dataclass
class Client(ABC):
    """``credentials`` returns a fresh token. A request gets one try more than there are ``waits``."""

    request: Callable[[Request], tuple[int, str]]
    credentials: Callable[[], str]
    waits: Sequence[float] = ()
    token_lifetime: float = 3300
    _token: str = field(default="", init=False, repr=False)
    _token_expires: float = field(default=0, init=False, repr=False)

    def _tries(
        self,
        route: str,
        parameters: dict[str, Any],
        context: Mapping[str, Any],
        renew: bool = False,
    ) -> Iterator[Exchange]:
        """One set of tries, up to the first that succeeds. A set after a renewal counts on."""
        if renew:
            self._token_expires = 0
        for attempt, wait in enumerate(
            (0, *self.waits), start=len(self.waits) + 2 if renew else 1
        ):
            if wait:
                sleep(wait)
            requested_at = datetime.now(UTC)
            try:
                if time() >= self._token_expires:
                    self._token, self._token_expires = (
                        self.credentials(),
                        time() + self.token_lifetime,
                    )
                status, body = self.request(
                    Request(route, parameters, self._token, attempt, context)
                )
            except Exception as raised:
                status, body, cause, error = (
                    TIMEOUT_STATUS,
                    "",
                    "raised",
                    f"{type(raised).__name__}: {raised}",
                )
            else:
                cause, error = self._fault(status, body, context) or (None, None)
            yield Exchange(
                attempt,
                status,
                requested_at,
                datetime.now(UTC),
                body,
                renew,
                cause,
                error,
            )
            if cause is None:
                return

    @abstractmethod
    def _fault(
        self, status: int, body: str, context: Mapping[str, Any]
    ) -> tuple[str, str] | None:
        """Why a response is no answer, as a cause and a message."""


@dataclass
class PageClient(Client):
    """The report service. If the last try is refused, the token is renewed once and the tries start over."""

    waits: Sequence[float] = (2, 4)

    @property
    def most_tries(self) -> int:
        return 2 * (len(self.waits) + 1)

    def exchanges(self, wanted: Mapping[str, Any]) -> Iterator[Exchange]:
        """Every request made for one page, up to the first good answer or the last try."""
        parameters = {"page": wanted["page"]}
        if wanted.get("dt_start") and wanted.get("dt_end"):
            parameters |= {
                "dtStart": wanted["dt_start"].isoformat(),
                "dtEnd": wanted["dt_end"].isoformat(),
            }
        for renew in (False, True):
            for exchange in self._tries(wanted["route"], parameters, wanted, renew):
                yield exchange
            if exchange.status not in AUTH_FAILURE_STATUSES:
                return

    def _fault(
        self, status: int, body: str, context: Mapping[str, Any]
    ) -> tuple[str, str] | None:
        if status != 200:
            return "bad_status", f"HTTP status {status}"
        return _NOT_JSON_ERROR if _parse_json(body) is _NOT_JSON else None


@dataclass
class EntityClient(Client):
    """The CRM. A try succeeds if its body has an array at the entity's path, whatever its status."""

    waits: Sequence[float] = (10, 10)

    def exchanges(self, wanted: Mapping[str, Any]) -> Iterator[Exchange]:
        """Every request made for one tenant's list, up to the first good answer or the last try."""
        return self._tries(wanted["route"], {}, wanted)

    def _fault(
        self, status: int, body: str, context: Mapping[str, Any]
    ) -> tuple[str, str] | None:
        found = _parse_json(body)
        if found is _NOT_JSON:
            return _NOT_JSON_ERROR
        for key in context["path"]:
            found = found.get(key) if isinstance(found, dict) else None
        return (
            None
            if isinstance(found, list)
            else ("no_array", f"no array at {'|'.join(context['path'])}")
        )
