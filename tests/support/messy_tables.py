"""Generate small input tables full of edge cases: ties, duplicates, nulls and skewed keys.

All data is synthetic, including the intentionally corrupted pages and files.
"""

import random

from scentboard.schemas import ENTRY_FIELDS
from tests.support import rows

DOGS = (
    *["Oregistrerad"] * 6,
    *["Ekens Rex"] * 6,
    *(
        "",
        " ",
        "ekens rex",
        "Ekens  Rex ",
        "Ekens Rax",
        "Ekens Re",
        "Ekens Rexx",
        "Ekens Rxe",
    ),
    *(
        "Åsas Tor",
        "A\u030asas Tor",
        "ÅSAS\xa0TOR",
        "Åsas Tor \U0001f415",
        "Åsas Tor \uff21",
    ),
    *("A", "B", "All", "Bo Ek", "Oregistrerat", "Lång" * 80, "Lång" * 79 + "Lång"[:-1]),
)
HANDLERS = ("", "Bo Ek", "Åsa Al", "bo ek", "Eva & Co")
JUDGES = ("okänd", "", "Anna Ek", "Örjan Al", "Anna Ek, Örjan Al", "All")
BREEDS = ("Blandras", "blandras", "Tax", "ÖSTSPETS", "Östspets", "", "All")
DATES = (
    *(
        "2023-01-31",
        "2023-12-01",
        "2024-01-01",
        "2024-01-01,",
        "2024-12-31",
        "2025-01-01",
    ),
    *(
        "2021-06-15",
        "2024-02-29",
        "2023-02-29",
        "24/5/11",
        "2024-5-1",
        "",
        "0000-01-01",
    ),
)
SEARCH_TYPES = ("total", "total", "Inomhus", "Utomhus", "Fordon", "Behållare", "")
TIME_STRINGS = (
    "01:10,50",
    "70,50",
    "0:01:10,5",
    "1,005",
    "1,01",
    ",5",
    "2:",
    "1:2:3:4",
    "1,2,3",
    "",
)
BUTTON_TEXTS = ("Visa total",) * 4 + (
    "Visa sök 1",
    "Visa Fordonssök",
    "Visa sök",
    "Visa\xa0Inne",
)
LINK_WORDS = (
    *(
        "2024-05-11",
        "2024-05-11,",
        "24/5/11",
        "Ort",
        "-",
        "TEM",
        "TEM",
        "TSM",
        "TSM",
        "tem",
    ),
    *("NW1", "ELIT", "Inomhus", "Arrangör:", "Anordnare:", "Vind", "&", "Vittring"),
)
HEADINGS = ("", "<h2>Res Inomhus</h2>", "<H2 id='a'>x <b>Beh&aring;llare</b>\n</H2>")
EDGE_CASE_HEADINGS = ("<h2>Fordon</h2><h2>&nbsp;</h2>", "<h2>Resultat total</h2>")
JUDGE_BLOCKS = (
    "<div class='ruta domardiv'><p><b>Domare 1:</b> A B</p>\n<p>Domare 2: C D</p> (reserv)</div>",
    '<div class="domardiv2">x</div><DIV CLASS="domardiv">domare: åsa Ek-Al Ö\nDOMARE 2 :Bo</DIV>',
    '<div class="domardiv">Domare 1: A B. Domare 2: C D E F</div>',
    '<div class="domardiv"></div><p>Domare meddelas</p><p>Domare: Bo</p>',
    "<p><b>Domare:</b> Fel</p><pre>Domare: x</pre><p><em>Domare 1:\r\n &Ouml;rjan \r\nx</em></p>",
    "<p>Domare:</p>",
    "",
)
HIDDEN_MARKUP = (
    "",
    "<!-- <h2>x</h2><ul><li>Fel: 9</li></ul> -->",
    "<SCRIPT>'<ul></ul>'</SCRIPT>",
)
BAD_RESPONSES = (
    '{"body": "<a',
    '{"body": null}',
    '{"a": {"body": ""}}',
    '{"body": 5}',
    "[]",
    "",
)
BAD_FILES = (
    '[{"url": "?arr=1"}, {"url"',
    '{"url": "?arr=2"}',
    "[] []",
    "[null]",
    "[3]",
    "",
    None,
)


class MessyTableGenerator:
    """Generate random rows for all input tables from a single seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, list[dict]]:
        """Return the rows of every input table, keyed by table name."""
        links = [self.link(index) for index in range(40)]
        result_links = [f"{link}&m={page}" for link in links for page in range(3)]
        return {
            "listing_responses": self.deliveries(
                [self.response(links) for _ in range(30)]
            ),
            "competition_pages": self.fetches(links, self.competition_page),
            "result_pages": self.fetches(result_links, lambda _: self.result_page()),
            "subpage_records": [
                self.subpage_record(self.pick(links)) for _ in range(80)
            ],
            "result_files": [self.result_file(index) for index in range(24)],
            "competitions": [
                rows.stored(self.record(), self.hours()) for _ in range(70)
            ],
            "participants": self.searches(),
        }

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value, null_rate: float = 0.1):
        return None if self.chance(null_rate) else value

    def hours(self) -> float:
        return self.pick((-0.5, 0, 1, 1, 2.5, 800))

    def link(self, index: int) -> str:
        edge_cases = {
            0: "?page=kalender",
            1: "?page=x&arr=",
            2: "?PAGE=x&arr=3arr=4",
            3: "?tavling=3",
        }
        return edge_cases.get(index, f"?page=showres&arr={index}")

    def deliveries(self, fetches: list[dict]) -> list[dict]:
        statuses = (200,) * 30 + (304, 400, 429, None)
        fetch_ids = self.random.sample(range(10_000), len(fetches))
        fetch_rows = [
            {**fetch, "fetch_id": fetch_id, "http_status": self.pick(statuses)}
            for fetch_id, fetch in zip(fetch_ids, fetches)
        ]
        return fetch_rows + self.random.sample(fetch_rows, len(fetch_rows) // 4)

    def fetches(self, links: list[str], make_page) -> list[dict]:
        fetched_links = [
            link
            for link in links
            for _ in range(self.pick((0, 1, 1, 1, 1, 2, 2, 2, 3, 3)))
        ]
        return self.deliveries(
            [
                rows.fetch(
                    f"{rows.SITE_URL}/{link}",
                    self.or_null(make_page(link), 0.02),
                    self.hours(),
                )
                for link in fetched_links
            ]
        )

    def link_text(self) -> str:
        words = self.some(lambda: self.pick(LINK_WORDS), 14)
        return "".join(word + self.pick((" ", "\xa0", " \n")) for word in words)

    def response(self, links: list[str]) -> dict:
        templates = (
            '<a href="{href}">{text}</a>',
            "<A title='a>b' data-href='page=no' HREF='{href}'> <b>{text}</b><br>x&amp;lt;</A>",
            '<a title="page=x" href="/">{text}</a><abbr href="{href}"></abbr><a name="page="></a>',
            '<!-- <a href="{href}">x</a> --><a href="/TAVLING/1"></a>',
        )

        def make_anchor() -> str:
            href = self.pick(links).replace("&", self.pick(("&", "&amp;")))
            return self.pick(templates).format(href=href, text=self.link_text())

        row = rows.response("".join(self.some(make_anchor, 16)), self.hours())
        edge_case = self.pick(
            ({"list_year": 2019}, {"list_type": "TEM"}, {"response_text": None})
        )
        malformed = {"response_text": self.pick(BAD_RESPONSES)}
        return row | self.pick(
            (edge_case, malformed, malformed, {}, {}, {}, {}, {}, {})
        )

    def competition_page(self, link: str) -> str:
        templates = (
            """<button data-id="no" onclick="location='{target}'" id='k'>\n {text} </button>""",
            "<BUTTON onclick='if(a>1)location=&#39;/{target}&#39;'><i>{text}</i></BUTTON>",
            f"""<button onclick="location='{rows.SITE_URL}/{{target}}'">{{text}}</button>""",
            """<button onclick="location=x">Visa karta</button>
               <button onclick="location='y'">visa bilder</button>""",
        )

        def make_button() -> str:
            target = f"{link}&amp;m={self.random.randrange(3)}"
            return self.pick(templates).format(
                target=target, text=self.pick(BUTTON_TEXTS)
            )

        return "".join(self.some(make_button, 5))

    def list_item(self) -> str:
        numeric_labels = (
            "Placering",
            "Poäng",
            "Totalpoäng",
            "Fel",
            "Totalfel",
            "Startnr",
            "Startnr",
        )
        values = ("1", "2", "03", "-", "9" * 20)
        lines = [(label, self.pick(values)) for label in numeric_labels]
        lines += [(label, self.pick(TIME_STRINGS)) for label in ("Tid", "Totaltid")]
        lines += [(label, self.pick(DOGS)) for label in ("Förare", "Hund", "Ras")]
        teams = (
            "Bo &amp; Rex &amp; Co ",
            "Bo&Rex",
            "Placering &amp; x",
            "Bo &amp; ",
            "Bo & Tor",
        )
        team_tags = self.some(lambda: f"<strong>{self.pick(teams)}</strong> ", 2)
        spaces = ("", " ", "&nbsp;", "\n")
        line_endings = ("<br>\n", "\r\n", " ")
        fields = [
            f"{label}:{self.pick(spaces)}{value}{self.pick(line_endings)}"
            for label, value in self.random.sample(
                lines, self.random.randint(0, len(lines))
            )
        ]
        return f"<li>{''.join(team_tags + fields)}</li>"

    def result_page(self) -> str:
        items = "".join(self.some(self.list_item, 4))
        lists = self.pick(
            ("", f"<UL id='r'>{items}</UL>", f"<ul>{items}</ul><ul><li></li></ul>")
        )
        heading = self.pick(HEADINGS * 2 + EDGE_CASE_HEADINGS)
        return (
            self.pick(HIDDEN_MARKUP)
            + "<link>"
            + heading
            + self.pick(JUDGE_BLOCKS)
            + lists
        )

    def subpage_record(self, link: str) -> dict:
        def make_subpage() -> tuple:
            url = f"{rows.SITE_URL}/{link}&m={self.random.randrange(3)}"
            return self.or_null(url, 0.03), self.pick(BUTTON_TEXTS * 3 + (None, " "))

        return rows.subpage_record(
            self.link_text(), *self.some(make_subpage, 5), main_url=link
        )

    def entry(self, start_number: int) -> dict:
        entry = {
            "placement": self.random.randint(0, 9),
            "dog_call_name": self.pick(("", "Rex")),
            "points": self.pick((0, 25, 25, 50)),
            "faults": self.pick((0, 0, 1)),
            "time_text": self.pick(TIME_STRINGS),
            "start_number": self.pick((start_number,) * 9 + (0,)),
            "handler": self.pick(HANDLERS),
            "dog_full_name": self.pick(DOGS),
            "dog_breed": self.pick(BREEDS),
        }
        null_rate = self.pick((0, 0, 0, 0.1, 0.1, 1))
        return {name: self.or_null(entry[name], null_rate) for name in ENTRY_FIELDS}

    def record(self) -> dict:
        def make_result_set() -> dict:
            entries = [
                self.entry(start_number)
                for start_number in range(self.random.randint(0, 12))
            ]
            return {
                "sok": self.or_null(self.pick(SEARCH_TYPES)),
                "domare": self.or_null(self.some(lambda: self.pick(JUDGES), 3)),
                "tabell": self.or_null(entries),
            }

        competition = rows.record(
            self.link(self.random.randrange(16)) + self.pick(("", "&m=0")),
            *self.some(make_result_set, 4),
            datum=self.pick(DATES),
            typ=self.pick(("TEM", "TSM", "Inomhus", "")),
            klass=self.pick(("NW1", "ELIT", "")),
        )
        return {name: self.or_null(value, 0.07) for name, value in competition.items()}

    def result_file(self, index: int) -> dict:
        content = (
            self.pick(BAD_FILES) if self.chance(0.3) else self.some(self.record, 3)
        )
        name_template = self.pick(
            ("competition_results_{}.json",) * 8 + ("x_{}.json", "Competition_{}")
        )
        return {
            **rows.result_file(self.hours(), content),
            "file_name": name_template.format(index),
        }

    def search(self) -> dict:
        rare_dog = f"Dog {self.random.randrange(150)}"
        rare_handler = f"Handler {self.random.randrange(400)}"
        is_rare = self.chance(0.15)
        return rows.search(
            comp_id=self.or_null(self.pick((1, *[self.random.randrange(40)] * 2))),
            klass=self.pick(("NW1", "NW1", "NW2", "NW3", "ELIT", "", "All")),
            datum=self.pick(DATES),
            typ=self.pick(("TSM", "TSM", "TEM", "", "All")),
            arrangor=self.pick(("", "Klubben", "Ringen", rare_dog)),
            typ_av_sok=self.pick(SEARCH_TYPES),
            domare=self.pick(JUDGES),
            forare=rare_handler if is_rare else self.pick(HANDLERS),
            stamtavlenamn=rare_dog if is_rare else self.pick(DOGS),
            hundras=self.pick(BREEDS),
            start_position=self.or_null(self.random.randint(0, 41)),
            placering=self.or_null(self.random.randint(0, 30)),
            poang=self.or_null(self.pick((0, 12, 25, 25, 100))),
            fel=self.or_null(self.pick((0, 0, 1, 11))),
            tid=self.or_null(
                self.pick((0.0, 30.0, 60.0, 300.0, self.random.uniform(0, 400)))
            ),
        )

    def searches(self) -> list[dict]:
        searches = [self.search() for _ in range(1500)]
        tied_time_rows = [
            rows.search(typ_av_sok=f"always {seconds}", tid=seconds, poang=points)
            for seconds in (0.0, 7.0)
            for points in range(5)
        ]
        later_duplicates = [
            {**row, "collected_at": rows.at(9)}
            for row in self.random.sample(searches, 200)
        ]
        return searches + tied_time_rows + later_duplicates
