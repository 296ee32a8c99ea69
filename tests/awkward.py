"""Small test tables covering edge cases: nulls, blanks, ties, boundary values, cycles and key skew.

All names, URLs and texts are synthetic, and the malformed files are intentional.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from barriolens.schemas import (
    COUNT,
    FLAG,
    LIST,
    LISTING_FIELDS,
    POST_FIELDS,
    SOURCE_FIELDS,
    TEXT,
    TIME,
)
from tests.support import Row

TODAY = datetime(2025, 6, 30)
NBSP = "\N{NO-BREAK SPACE}"
BLANKS = [None, "", " ", f"\t{NBSP}"]

STATES = ["Sierra Añil"] * 12 + [
    "SIERRA AÑIL",
    "Sierra An\N{COMBINING TILDE}il",
    "Costa Ámbar",
    *BLANKS,
]
MUNICIPALITIES = ["Villa Zúmara"] * 14 + [
    "villa zúmara",
    "Villa Zúmara ",
    "Navazco",
    "Navazco",
    "all",
    "🌞",
    "ﬁn",
    *BLANKS,
]
COLONIAS = ["Centro"] * 8 + ["Lomas de Irzal"] * 3 + ["centro", *BLANKS]
PROPERTY_TYPES = (
    ["house"] * 8 + ["apartment"] * 4 + ["HOUSE", "Apartment", "apartment ", *BLANKS]
)
PORTALS = ["Techoria"] * 4 + [
    "techoria",
    "Catastro Zumareno",
    "Nidario Norte",
    "eUmbral.example",
    "",
]
FORUMS = ["Foro Ladrillar"] * 4 + ['Diario "El Eco"', "foro ladrillar", ""]
PRICES = [
    None,
    0,
    -0.01,
    0.01,
    1999999.99,
    2e6,
    2.7e6,
    3e6,
    3000000.01,
    4.5e6,
    5e6,
    1e7,
    1.5e7,
    2e7,
    9e12,
]
LISTING_STATUSES = [
    "active",
    "Active",
    "active ",
    "sold",
    f"{NBSP}Vendido",
    "nuevo",
    "NEW",
    "retirado",
    *BLANKS,
]
LEGAL_STATUSES = [
    "manual_review",
    " Pending ",
    "\tpending",
    "libre",
    "libre ",
    "Sin Gravamen",
    "approved",
    *BLANKS,
]
SENTIMENTS = [
    "Positive",
    "positive",
    " Positive",
    "Negative",
    "NEGATIVE",
    "Neutral",
    "Neutral-Negative",
    *BLANKS,
]
LISTING_TEXTS = [
    "VENTA URGENTE",
    "casa en venta",
    "urgente: remate",
    "Reducción de precio",
    "reduccion de precio",
    "liquidaci🌞n",
    "Liquidación con patio\r\ny cita",
    ' 50% "contado", planos\\nivel_2 ',
    *BLANKS,
]
POST_TEXTS = [
    "¿Alguien me explica lo de crédito?",
    "¿alguien me explica LO DE la renta? ",
    "Quiero comprar, no vender",
    "La ventana; 𝐀venta; venta2",
    "VENDO\ncon interés y es urgente",
    "no tengo",
    "crédito, mal asesor, escrituración",
    ' "Obra", puente y seguridad;\r\nplusvalía\\ ',
    "zonificación🌞permiso torres",
    *BLANKS,
]
QUESTIONS = [
    "¿Casas o depas en el Centro de 2 a 3 millones?",
    "LOMAS DE IRZAL, VILLA ZUMARA O NAVAZCO, HASTA $4,500,000",
    "departamento en Sierra An\N{COMBINING TILDE}il desde 3m",
    "casa de 5 a 2 mdp en Toluca 🌞",
    "casa " * 3000 + "mínimo $3,000,000.01",
    *BLANKS,
]
KEYWORDS = [
    "crédito",
    "CRÉDITO",
    f" crédito{NBSP}",
    "credito",
    "precio",
    "seguridad",
    "teleférico",
    *BLANKS,
]
ENGAGEMENT_METRICS = [
    '{"likes": 2, "replies": 1}',
    '{"a": -1.5, "b": "3", "c": true, "d": {"e": 4}, "f": 1e2}',
    "[1]",
    "7",
]
ENGAGEMENT_METRICS += ['{"likes": ', '{"likes": 5},1] x', "{}", *BLANKS]


class EdgeCaseGenerator(random.Random):
    def time(self, nullable: bool = True) -> datetime | None:
        """Return a random timestamp, usually recent and often within a microsecond of midnight."""
        if nullable and self.random() < 0.06:
            return self.choice([None, None, datetime(1970, 1, 1), datetime(2031, 1, 1)])
        days_ago = self.choice(
            [
                0,
                7,
                14,
                30,
                60,
                90,
                91,
                180,
                self.randrange(200),
                *[self.randrange(35)] * 12,
            ]
        )
        return TODAY - timedelta(
            days=days_ago,
            microseconds=self.choice([0, 0, 1, -1, -120_000, 43_200_000_000]),
        )

    def items(self, pool: list) -> list | None:
        return self.choice([None, [], *[self.choices(pool, k=self.randint(1, 4))] * 5])

    def row(self, **pools: list) -> Row:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def advert(self) -> Row:
        return self.row(
            title=LISTING_TEXTS,
            description=LISTING_TEXTS,
            price=PRICES,
            property_type=PROPERTY_TYPES,
            square_meters=[None, 0, 79.99, 80, 100, 100, 120, 120.01, 125],
            state=STATES,
            municipality=MUNICIPALITIES,
            colonia=COLONIAS,
            listing_status=LISTING_STATUSES,
        )

    def listing(self, row_id: int) -> Row:
        return self.advert() | self.row(
            id=[row_id],
            listing_id=[f"L{row_id}"],
            source_name=PORTALS,
            source_url=[f"https://portal.example/{self.randrange(300)}"] * 8 + BLANKS,
            address=[
                f"Calle {self.randrange(150)}",
                f" CALLE{NBSP} {self.randrange(150)}",
                *BLANKS[:3],
            ],
            latitude=[None, 0, 91, *[self.randrange(-10, 10) / 200] * 12],
            longitude=[None, 0, 180, -180, *[self.randrange(-12, 12) / 200] * 12],
            broker_name=[
                "Red Quilmora",
                " RED QUILMORA",
                "Ana Irz",
                "Sol Urm",
                *BLANKS,
            ],
            created_at=[self.time()],
            last_seen_at=[self.time(), TODAY],
            legal_status=LEGAL_STATUSES,
        )

    def sighting(self, row_id: int, listings: list[Row]) -> Row:
        listing = self.choice(
            [
                listings[0],
                self.choice(listings[:40]),
                {"source_name": "X", "listing_id": "gone"},
            ]
        )
        arrived_at = self.time(nullable=False)
        return self.advert() | self.row(
            sighting_id=[row_id],
            source_name=[listing["source_name"]],
            listing_id=[listing["listing_id"]],
            arrived_at=[arrived_at],
            seen_at=[arrived_at] * 4 + [arrived_at - timedelta(days=9)],
        )

    def post(self, row_id: int) -> Row:
        def make_url(post_id: int) -> str:
            return f"https://foro.example/{post_id}"

        return self.row(
            id=[row_id],
            content_id=[f"c{row_id}"],
            source_key=["foro", "vedado", "FORO", *BLANKS],
            source_name=FORUMS,
            source_type=["local_news", "local_news", "forum", None],
            platform=["Foro", "Foro", "Foro", "Plaza", *BLANKS[:3]],
            content_type=[
                "articles",
                "articles",
                "questions_answers",
                "housing_program_questions",
                "comments",
                None,
            ],
            title=POST_TEXTS,
            content=POST_TEXTS,
            author_display_name=[f"vecina_{self.randrange(60)}"] * 8 + BLANKS,
            published_at=[self.time()],
            source_url=[make_url(row_id)] * 16
            + [make_url(row_id - 1), make_url(7), *BLANKS],
            parent_url=[make_url(row_id - 1)] * 12
            + [make_url(row_id), make_url(row_id + 1), make_url(7), *BLANKS],
            discussion_id=[
                "hilo",
                f"h{self.randrange(300)}",
                f"h{self.randrange(300)}",
                None,
                "",
            ],
            engagement_metrics=ENGAGEMENT_METRICS,
            state=STATES,
            municipality=MUNICIPALITIES,
            neighborhood=COLONIAS,
            asking_price=PRICES,
            transaction_context=[
                "compra",
                " VENTA",
                "renta o venta",
                "ventana",
                "legal",
                *BLANKS,
            ],
            housing_program_references=[
                self.items(["Techo Semilla", " Techo Semilla", "Fondo Nidal", *BLANKS])
            ],
            extracted_keywords=[self.items(KEYWORDS)],
            sentiment=SENTIMENTS,
            legal_status=LEGAL_STATUSES,
        )

    def form_entry(self) -> Row:
        text_inputs = ["Llamar", f"{NBSP}Ñu\n b\t", "álvaro", "Zoe", *BLANKS]
        return self.row(
            form=["followup", "contact", "kpi", "other"],
            submitted_at=[self.time(nullable=False)],
            **dict.fromkeys(
                (
                    "notes",
                    "contact_name",
                    "contact_role",
                    "company",
                    "email",
                    "contact_location",
                ),
                text_inputs,
            ),
            property_id=[None, 1, 1, 2, 9999],
            status=[None, "open", "closed", "Open", ""],
            metric_date=[
                None,
                date(2025, 5, 30),
                date(2025, 5, 31),
                date(2025, 6, 29),
                date(2025, 7, 4),
            ],
            properties_added=[None, -1, 0, 7, 2**31 - 1],
            appointments=[None, -1, 0, 3, 2**31 - 1],
        )

    def saved_search(self) -> Row:
        return self.row(
            user_id=range(8),
            search_name=["búsqueda"],
            municipality=[None, None, "VILLA ZÚMARA", "Navazco", ""],
            property_type=[None, None, "House", "apartment"],
            min_price=[None, None, 0, 2e6, 5e6],
            max_price=[None, None, 3e6, 5e6],
            keywords=[None, self.items(["PATIO", "50%", "venta", "p%o", None, ""])],
            price_drop_percent=[None, 0, 10, 50],
            created_at=[self.time(nullable=False)],
        )

    def json_value(self, data_type) -> object:
        """Return a random value for the type: usually valid, sometimes a parseable edge case, rarely invalid."""
        valid, edge_cases, invalid = {
            TEXT: (
                ["texto", ' a,"b"\r\nñ ', "true", "[x]"],
                ["", None, 7, "0", "🌞"],
                ["x" * 300, True, ["x"]],
            ),
            TIME: (
                [
                    "2025-06-01T10:00:00Z",
                    "2025-06-01",
                    "2025-03-09 02:30:00.1234567-06:00",
                    "2025-06-01T10:00",
                ],
                ["", None],
                [
                    "2025-02-30",
                    "hace dos días",
                    "2025-06-01T25:00:00",
                    "2025-6-1",
                    "2025-06-01\n",
                    "2025-06-01Z",
                    5,
                ],
            ),
            COUNT: (
                [2, "3", "+4", -1],
                ["", None, 0, "0", 2.5, False],
                ["2.5", "tres", 2**31, " 2", True],
            ),
            LIST: (
                [["a", "ñ"], []],
                [None, "a, b", '["a"]', {"a": 1}, [None, 7, " b"]],
                [True],
            ),
            FLAG: ([True, False], ["TRUE", "yes", 1, None], [" true"]),
        }.get(
            data_type,
            (
                [12, 12.345, "1234.565", "-0.005", "1e2", ".5", "5."],
                ["", None, 0, "0", False, "1e-999999", "0e99"],
                [
                    "1,5",
                    "$5",
                    "NaN",
                    "1e999999",
                    1e30,
                    "9999999999999999.995",
                    "1f",
                    {"a": 1},
                ],
            ),
        )
        return self.choice(self.choices([valid, edge_cases, invalid], [84, 15, 1])[0])

    def json_record(self, fields: dict, id_fields: list[str]) -> dict:
        record = {
            name: self.json_value(data_type)
            for name, data_type in fields.items()
            if self.random() < 0.6
        }
        for name in (
            "title",
            "content",
            "body",
            "source_url",
            "thread_url",
            "parent_url",
        ):
            if name in record:
                record[name] = self.choice(["texto", "", None, 'ñ "x",\n'])
        for name in id_fields:
            record.pop(name, None)
            if self.random() < 1.2 / (len(id_fields) + 0.5):
                record[name] = self.choice(
                    [
                        "L1",
                        "L2",
                        "c1",
                        "c2",
                        f"n{self.randrange(9)}",
                        5,
                        "5",
                        "0",
                        0,
                        "",
                        None,
                    ]
                )
        return record

    def raw_body(self, is_forum: bool) -> str:
        aliases = dict.fromkeys(
            ("body", "description", "author", "thread_url", "thread_id", "colonia"),
            TEXT,
        )
        post_fields = (
            POST_FIELDS
            | aliases
            | {"created_at": TIME, "price": POST_FIELDS["asking_price"]}
        )

        def make_record() -> object:
            if self.random() < 0.06:
                return self.choice(
                    [None, 7, "sin datos", [], '{"listing_id": "L1"}', {}]
                )
            if is_forum or self.random() < 0.15:
                return self.json_record(
                    post_fields,
                    ["content_id", "comment_id", "discussion_id", "post_id"],
                )
            return self.json_record(LISTING_FIELDS, ["listing_id"])

        body = json.dumps(
            [make_record() for _ in range(self.randrange(14))],
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            "",
            " \n",
            "null",
            '"x"',
            "<html>",
            body[:-1],
            body + "]",
            body + " x",
            "{},{}",
            "[NaN]",
        ]
        return self.choice(
            [f"\n {body}\n"] * 30 + [json.dumps(make_record())] * 3 + malformed
        )

    def staged_body(self, fields: dict) -> str:
        def make_cell(name: str) -> str:
            pools = {
                "listing_id": ["L1", "L2", "L3", "n1", "n2", "n3", "n4", ""],
                "content_id": ["c1", "c2", "c3", "n1", "n2", "n3", "n4", ""],
                "source_name": ["Techoria", "Foro Ladrillar"] * 5 + [""],
                "source_key": ["foro", "nueva"] * 5
                + (["", "FORO"] if fields is POST_FIELDS else [""]),
                "content_type": ["comments"] * 8 + ["", "Comments", "x" * 101],
                "engagement_metrics": ['{"b": 1.50, "a": 2}'] * 9
                + ["", "null", '{"a": ', "1,2"],
            }
            if name in pools:
                return self.choice(pools[name])
            value = self.json_value(fields[name])
            if fields[name] == LIST:
                return self.choice([json.dumps(value)] * 50 + ["", '["a", ', '["a"]]'])
            return "" if value is None else str(value)

        buffer = io.StringIO()
        writer = csv.writer(buffer)
        writer.writerow(fields)
        for _ in range(self.randrange(25)):
            row = [make_cell(name) for name in fields]
            writer.writerow(self.choice([row] * 20 + [row[:-1], row[:3], [*row, ""]]))
        return self.choice(
            [buffer.getvalue()] * 10 + [buffer.getvalue().removesuffix("\r\n"), ""]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    gen = EdgeCaseGenerator(seed)
    listings = [gen.listing(row_id) for row_id in range(-2, 400)]
    sightings = [gen.sighting(row_id, listings) for row_id in range(500)]
    portals = [
        {
            "source_name": "Techoria",
            "source_type": "portal",
            "status": "allowed",
            "partner_required": True,
        },
        {
            "source_name": "Nidario Norte.mx",
            "status": "restricted",
            "partner_required": True,
            "source_key": None,
        },
        {
            "source_name": "Lotes",
            "status": "restricted",
            "partner_required": "true",
            "source_key": "",
        },
        {"source_type": "portal"},
        "no entry",
    ]
    forums = [
        {
            "source_key": "foro",
            "source_name": "Foro Ladrillar",
            "source_type": "forum",
            "state": "all",
        }
        | {
            "language": "es-MX",
            "enabled": "TRUE",
            "content_types": ["a", 1],
            "last_crawled_at": "ayer",
        },
        {
            "source_key": "vedado",
            "source_name": "Vedado",
            "source_type": "qa",
            "status": "restricted",
        }
        | {
            "access_method": "partner_required",
            "last_success_at": "2025-06-30T00:00:00-06:00",
            "enabled": 1,
        },
        {
            "source_key": "techoria",
            "source_name": "Second entry",
            "source_type": "forum",
        },
        {
            "source_key": "callada",
            "source_name": "Callada",
            "geographic_scope": "MX",
            "enabled": True,
        },
    ]
    delivery_times = [gen.time(nullable=False) for _ in range(10)] * 2
    staged_schemas = {
        "properties.csv": LISTING_FIELDS,
        "community_content.csv": POST_FIELDS,
        "source_configs.csv": SOURCE_FIELDS,
        "other.csv": LISTING_FIELDS,
    }
    return {
        "listings": listings,
        "listing_sightings": sightings + gen.choices(sightings, k=60),
        "community_content": [gen.post(row_id) for row_id in range(-2, 900)],
        "source_registry": [
            {
                "source_key": "foro",
                "source_name": "Foro viejo",
                "status": "allowed",
                "country": "MX",
            },
            {
                "source_key": "vedado",
                "source_name": "Vedado",
                "status": "restricted",
                "created_at": TODAY,
            },
            {"source_key": " ", "source_name": "Espacio"},
        ],
        "property_followups": [
            gen.row(
                property_id=[1, gen.randrange(420)],
                note=["nota", ""],
                created_at=[gen.time()],
            )
            for _ in range(200)
        ],
        "monitoring_alerts": [
            gen.row(
                keyword=[
                    "Venta urgente",
                    "venta urgente",
                    "liquidaci_n",
                    "Reducción de precio",
                ],
                property_id=[None, 1, gen.randrange(40), gen.randrange(420)],
                created_at=[gen.time(), TODAY],
            )
            for _ in range(200)
        ],
        "form_entries": [gen.form_entry() for _ in range(300)],
        "export_history": [
            gen.row(
                created_at=[gen.time(), TODAY],
                report_type=["x"],
                format=["CSV"],
                filename=["x.csv"],
            )
            for _ in range(60)
        ],
        "saved_searches": [gen.saved_search() for _ in range(40)],
        "registry_files": [
            {"file_no": 5, "file_name": "forums.json", "body": json.dumps(forums)},
            {"file_no": 2, "file_name": "portals.json", "body": json.dumps(portals)},
            {"file_no": 1, "file_name": "lone.json", "body": json.dumps(forums[0])},
        ],
        "raw_files": [
            {
                "delivery_id": delivery_id,
                "delivered_at": time,
                "file_name": f"{key}.json",
                "body": gen.raw_body(is_forum),
            }
            for delivery_id, time in enumerate(delivery_times)
            for key in (
                "foro",
                "vedado",
                "techoria",
                "nidario_norte.mx",
                "lotes",
                "Techoria",
            )
            for is_forum in [key in ("foro", "vedado")]
        ],
        "staged_files": [
            {
                "run_id": run_id,
                "staged_at": time,
                "file_name": name,
                "body": gen.staged_body(fields),
            }
            for run_id, time in enumerate(delivery_times)
            for name, fields in staged_schemas.items()
        ],
        "broker_questions": [
            gen.row(question=QUESTIONS, asker_municipality=MUNICIPALITIES)
            for _ in range(80)
        ],
        "property_sales": [
            gen.row(
                property_id=[None, gen.randrange(420)],
                sold_at=[gen.time()],
                buyer_name=["Fondo", *BLANKS],
            )
            for _ in range(200)
        ],
        "competitor_subscriptions": [
            gen.row(
                user_id=[1, 2],
                municipality=MUNICIPALITIES,
                own_brokers=[gen.items(BLANKS)],
            )
            for _ in range(12)
        ],
    }
