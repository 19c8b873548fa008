"""Test data builders for tracker tables. All people, addresses, texts and errors are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.functions.people import BOTS
from threadmill.functions.vectors import DIMENSION
from threadmill.schemas import REACTIONS, TABLE_SCHEMAS

REPO = "acme/widgets"
RATE_LIMITED = json.dumps({"message": "Too many requests", "status": "403"})

_ids = count(1)


def at(day: float = 0) -> datetime:
    """Return the UTC timestamp `day` days after 2023-01-01."""
    return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(days=day)


def comment_url(repo: str, number: object) -> str:
    return f"https://tracker.example.com/{repo}/issues/{number}#issuecomment-1"


def issue(
    number: int, login="ann", repo=REPO, labels=(), fetched=100, created=0, **fields
) -> dict:
    return {
        "issue_id": number,
        "repo": repo,
        "number": number,
        "fetched_at": at(fetched),
        "title": f"Issue {number}",
        "body": f"Text of issue {number}",
        "author": None if login is None else {"login": login, "type": "User"},
        "labels": None if labels is None else [{"name": name} for name in labels],
        "state": "open",
        "created_at": at(created),
        "updated_at": at(created),
        **fields,
    }


def comment(
    comment_id: int, number, login="bob", repo=REPO, fetched=100, created=1, **fields
):
    return {
        "comment_id": comment_id,
        "repo": repo,
        "html_url": comment_url(repo, number),
        "fetched_at": at(fetched),
        "author": None if login is None else {"login": login, "type": "User"},
        "body": f"Comment {comment_id}",
        "created_at": at(created),
        "updated_at": at(created),
        **fields,
    }


def profile(login: str, fetched=0, **fields) -> dict:
    return {"login": login, "user_id": 1, "fetched_at": at(fetched), **fields}


def direction(*leading: float) -> list[float]:
    """Return a vector of the leading values, zero-padded to DIMENSION."""
    return [*leading, *[0.0] * (DIMENSION - len(leading))]


def entry(entry_id: int, vector, **fields) -> dict:
    defaults = {
        "entry_id": entry_id,
        "issue_id": entry_id,
        "repo": REPO,
        "inserted_at": at(),
    }
    return {**defaults, "vector": vector, **fields}


def make_response(file_name: str, payload, repo=REPO, fetched=500) -> dict:
    """Build a raw response record, JSON-encoding the payload unless it is a string or None."""
    is_raw = payload is None or isinstance(payload, str)
    return {
        "fetch_id": next(_ids),
        "repo": repo,
        "file_name": file_name,
        "fetched_at": at(fetched),
        "payload": payload if is_raw else json.dumps(payload, indent=4),
    }


def page(
    number: int, payload, repo=REPO, crawl_id=1, http_status=200, fetched=500
) -> dict:
    metadata = {"page": number, "crawl_id": crawl_id, "http_status": http_status}
    return {**make_response("", payload, repo, fetched), **metadata}


def issue_json(number, login="ann", **fields) -> dict:
    return {
        "id": 9_000_000_000,
        "number": number,
        "title": f"Issue {number}",
        "body": f"Text of issue {number}",
        "user": None if login is None else {"login": login},
        "state": "open",
        "created_at": "2024-01-31T12:00:00Z",
        "comments_url": f"https://api.tracker.example.com/repos/a/b/issues/{number}/comments",
        **fields,
    }


def comment_json(comment_id, number, login="bob", **fields) -> dict:
    return {
        "id": comment_id,
        "html_url": comment_url(REPO, number),
        "user": None if login is None else {"login": login},
        "body": f"Comment {comment_id}",
        "created_at": "2024-02-01T08:30:00Z",
        **fields,
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tracker(folder: Path, **tables: list[dict]) -> str:
    """Write all tracker tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_to_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each of the given tables in `folder`."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows), table_dir / f"part-{next(_ids)}.parquet"
        )
    return str(folder)


@contextmanager
def made_unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any attempt to parse them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)


class EdgeCaseTracker:
    """Generate random tables with nulls, duplicates, ties, unusual text and malformed payloads.

    Repos, issues, logins and vectors are skewed: one hot value covers a third of the rows.
    """

    REPOS = (REPO, "other/widgets", "Zeta/a b%=é", "acme/.config")
    NUMBERS = (874, *range(1, 25), 99999, 100000)
    LOGINS = (
        "ann",
        None,
        *BOTS,
        "gputester",
        "other[bot]",
        "Ann",
        "Éva",
        *"bcdefghijklmnop",
    )
    LABELS = (
        *("bug", "Bug", "area/io", "area/ui"),
        *("won't do", 'a, "b"', "\\x41\t", "🐛\u200b", "", None),
    )
    PLACES = (
        "Avonlea",
        " avonlea ",
        "Avonlee",
        "Vonlea",
        "Ulm",
        "Ulme",
        "Málagua",
        "Malagua",
        "",
    )
    PIECES = (
        *(
            "crash",
            "Cache",
            "slow",
            "\u212aelvin",
            "İo",
            "é🎉",
            "NA",
            "None",
            "null",
            "007",
            "",
        ),
        *(
            " ",
            "\t",
            "\n",
            "\r\n",
            "\r",
            "\u2028",
            '"',
            "\\",
            ",",
            "'",
            "<!--",
            "-->",
            "<!-->",
        ),
        *(
            "\n## Steps\n",
            "\n# \n",
            "\n####### x\n",
            "\n **Setup**: \n",
            "\n**a*b**\n",
            "\n****\n",
        ),
        *(" @Ann ", " @b-c@d ", " ann@example.com "),
        *(" #3 ", " #007#8 ", " #12ab ", " x#5 ", " #874 "),
    )
    BROKEN = (
        None,
        "",
        " \r\n\t",
        "<html>",
        '{"number": 1',
        '[{"id": 1}',
        "{}",
        "null",
        "7",
        '"a"',
    )
    ERRORS = (
        RATE_LIMITED,
        '{"message": "Gone", "status": 410}',
        '{"message": 5}',
        "[] []",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.themes = np.random.default_rng(seed).standard_normal((40, DIMENSION))

    def tables(self) -> dict[str, list[dict]]:
        return {
            "issues": self._versions(self._issue, 260, "repo", "number"),
            "issue_comments": self._versions(self._comment, 900, "comment_id"),
            "user_profiles": self._versions(self._profile, 70, "login"),
            "issue_vectors": [self._entry(entry_id) for entry_id in range(150)],
            "search_requests": [self._request(request_id) for request_id in range(14)],
            "gazetteer": [self._place(place_id) for place_id in range(9, 2, -1)],
            "listing_pages": [self._page() for _ in range(50)],
            "issue_files": [self._issue_file() for _ in range(220)],
            "comment_files": [self._thread_file() for _ in range(180)],
            "profile_files": [self._profile_file() for _ in range(70)],
        }

    def _any(self, *values):
        return self.random.choice(values)

    def _skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def _day(self) -> float:
        whole_days = self._any(-400, -1, 0, 1, 31, 200, 201)
        return whole_days + self._any(0, 0, 0.1, 0.25, 0.5, 1.234567e-3)

    def _text(self) -> str:
        return "".join(self.random.choices(self.PIECES, k=self._any(1, 1, 4, 12)))

    def _maybe(self, value):
        return None if self.random.random() < 0.15 else value

    def _labels(self) -> list:
        return self.random.choices(self.LABELS, k=self.random.randrange(4))

    def _versions(self, make_row, n_rows: int, *key_columns: str) -> list[dict]:
        """Generate versioned rows. Rows sharing a key and fetch time are exact duplicates."""
        first_by_key = {}
        rows = [make_row() for _ in range(n_rows)]
        return [
            first_by_key.setdefault(
                tuple(map(row.get, (*key_columns, "fetched_at"))), row
            )
            for row in rows
        ]

    def _post_fields(self) -> dict:
        return {
            "login": self._skewed(self.LOGINS),
            "repo": self._skewed(self.REPOS),
            "fetched": self._day() + self._any(300, 480),
            "created": self._day(),
            "author_association": self._any("OWNER", None, *["NONE"] * 40),
            "reactions": self._maybe(
                {name: self._maybe(self._any(0, 1, 7)) for name in REACTIONS}
            ),
        }

    def _issue(self) -> dict:
        return issue(
            self._skewed(self.NUMBERS),
            title=self._any("Same title", self._text()),
            body=self._maybe(self._text()),
            labels=self._maybe(self._any([], self._labels())),
            state=self._any("open", "open", "closed"),
            locked=self._any(True, False, None),
            comments=self._maybe(self.random.randrange(9)),
            closed_at=self._maybe(at(self._day())),
            **self._post_fields(),
        )

    def _comment(self) -> dict:
        number = self._skewed((*self.NUMBERS, "n7", "", "9" * 25, 555))
        duplicate_marker = f"{self._any('Duplicate', 'DUPLICATE')} of #{self._any(*self.NUMBERS, '9' * 25)}x"
        body = self._maybe(self._any(duplicate_marker, *[self._text()] * 5))
        return comment(
            self._skewed(range(700)), number, body=body, **self._post_fields()
        )

    def _person(self) -> dict:
        location_parts = self.random.choices(
            (*self.PLACES, "nowhere"), k=self._any(1, 1, 2, 3)
        )
        return {
            "name": self._maybe(self._any("Ann Example", "None", "")),
            "company": self._maybe(
                self._any(" @ @Acme ", "acme", "@", "Ünit", "(none)", "\tAcme")
            ),
            "location": self._maybe(self._any(",", "/", ", ").join(location_parts)),
            "followers": self._maybe(self.random.randrange(100)),
        }

    def _profile(self) -> dict:
        return profile(
            self._skewed(self.LOGINS) or "zed", self._day(), **self._person()
        )

    def _place(self, place_id: int) -> dict:
        coordinates = {
            "lat": self._any(-0.1, 5.0, 47.3, 95.0),
            "lon": self._any(-180.0, 0.0, 12.5),
        }
        names = {
            "place": self._any(*self.PLACES),
            "country": self._maybe("Exampleland"),
        }
        return {"place_id": place_id, **names, **coordinates}

    def _vector(self) -> list | None:
        if self.random.random() < 0.15:
            invalid_values = (math.nan, math.inf, -math.inf, None, 0.0)
            return self._any(None, [], [1.0] * 384, *map(direction, invalid_values))
        noise_scale = self._skewed((0.0, 0.2, 0.3, 0.9, 1.5))
        centroid = self.themes[self.random.randrange(4) if noise_scale else 0]
        return (
            self._any(1, 1, 4) * (centroid + noise_scale * self._any(*self.themes))
        ).tolist()

    def _subject(self) -> str | None:
        return self._any("history", "history", "History", "history.", "cache", None)

    def _entry(self, entry_id: int) -> dict:
        return entry(
            entry_id,
            self._vector(),
            issue_id=self._skewed(self.NUMBERS),
            repo=self._skewed(self.REPOS),
            inserted_at=at(self._day()),
            text=self._maybe(self._text()),
            subject=self._subject(),
        )

    def _request(self, request_id: int) -> dict:
        text_fields = {
            "query_text": self._maybe(self._text()),
            "subject": self._subject(),
        }
        return {"request_id": request_id, "vector": self._vector(), **text_fields}

    def _or_broken(self, payload):
        return (
            self._any(*self.BROKEN, *self.ERRORS)
            if self.random.random() < 0.2
            else payload
        )

    def _file(self, name: str, payload) -> dict:
        name = (
            name
            if self.random.random() < 0.95
            else self._any("notes.txt", "a_1.json.bak")
        )
        return make_response(
            name,
            self._or_broken(payload),
            self._skewed(self.REPOS),
            self._any(520, 540),
        )

    def _document_fields(self) -> dict:
        reaction_counts = {
            "total_count": self._any(0, 3),
            "+1": 2,
            "-1": self._any(1, None, "many"),
        }
        unknown_fields = {"extra": {"Deep": {"er": [1], "est": {}}, "n": 1.5}}
        return {
            "login": self._skewed(self.LOGINS),
            "body": self._maybe(self._text()),
            "updated_at": self._any(
                "2024-03-01T00:00:00Z", "2024-02-30T00:00:00Z", "soon", None
            ),
            "reactions": self._any(reaction_counts, reaction_counts, {}, None, 5),
            **self._any({}, unknown_fields, {"message": "hi"}),
        }

    def _issue_document(self, number) -> dict:
        labels = self._any(
            None, "bug", *[[{"name": name} for name in self._labels()]] * 3
        )
        fields = {
            "state": self._any("open", "open", "open", "closed"),
            "labels": labels,
        }
        fields |= {"title": self._maybe(self._text()), "comments": self._maybe(3)}
        fields |= self._any({"comments_url": None}, {"comments_url": "x"}, *[{}] * 9)
        return issue_json(number, **fields, **self._document_fields())

    def _page(self) -> dict:
        pr_markers = ({}, {}, {}, {}, {"pull_request": None}, {"pull_request": {}})
        numbers = self.random.choices(
            (*self.NUMBERS, None, "7"), k=self._any(0, 12, 20, 20, 20)
        )
        entries = [
            self._issue_document(number) | self._any(*pr_markers) for number in numbers
        ]
        return page(
            self._any(0, 1, 1, 1, 2, 2, 3, 5),
            self._or_broken(entries and [*entries, None, 5]),
            self._any(*self.REPOS),
            crawl_id=self._any(1, 2),
            http_status=self._any(403, *[200] * 12),
            fetched=self._any(520, 540),
        )

    def _issue_file(self) -> dict:
        number = self._skewed(self.NUMBERS)
        document = self._issue_document(self._any(*[number] * 20, 3, "3", 1.5))
        return self._file(f"issue_detail_{number:05d}.json", document)

    def _thread_file(self) -> dict:
        number = self._skewed(self.NUMBERS)
        ids = self.random.choices(
            (*range(600, 900), *[None, "7"] * 9), k=self._any(0, 2, 5)
        )
        comments = [
            comment_json(
                comment_id, self._any("n7", *[number] * 9), **self._document_fields()
            )
            for comment_id in [*ids, *ids[:1]]
        ]
        invalid_entries = self._any([], [], [None, 5, "text", [1]])
        return self._file(
            f"issue_comment_{number:05d}.json", [*invalid_entries, *comments]
        )

    def _profile_file(self) -> dict:
        login = self._skewed(self.LOGINS)
        document = {"login": self._any(*[login] * 12, 5, "b"), **self._person()}
        return self._file(f"user_detail_{login}.json", document)
