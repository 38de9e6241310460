"""Small source tables covering as many edge cases as possible. All names, values and corrupt data are synthetic."""

import csv
import io
import json
import math
import random
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import month

COLUMNS = {
    "cpi_cube": "geo ref_date product uom terminated_flag vector_id obs_value obs_status",
    "labour_cube": "geo ref_date characteristic sex age_group statistic data_type uom vector_id obs_value obs_status",
    "gdp_cube": "geo ref_date naics seasonal_adjustment prices estimates vector_id obs_value obs_status",
    "sdmx_obs": (
        "ref_area freq measure unit_measure activity adjustment transformation time_horiz methodology "
        "time_period obs_value obs_status"
    ),
    "policy_daily": "geo obs_date static_atable_v39079 v39079 received_at",
    "yields_daily": "geo obs_date yld_2y yld_10y received_at",
    "volatility_daily": "geo obs_date vix received_at",
    "cube_revisions": "revision_id cube_name geo vector_id ref_date is_deleted obs_value released_at received_at note",
    "landed_files": "file_id geo dataset source_url fetched_at http_status content_type payload",
    "areas": "geo area_kind parent_geo bloc population",
    "recessions": "recession_id geo start_date end_date dated_by",
    "index_specs": "spec_name group_name group_weight indicator_name direction",
}
TYPES = {
    **dict.fromkeys(
        ["vector_id", "revision_id", "file_id", "population", "recession_id"],
        pa.int64(),
    ),
    **dict.fromkeys(["received_at", "released_at", "fetched_at"], pa.timestamp("us")),
    **dict.fromkeys(["http_status", "direction"], pa.int32()),
    **dict.fromkeys(["start_date", "end_date"], pa.date32()),
    "is_deleted": pa.bool_(),
    "group_weight": pa.float64(),
    "payload": pa.binary(),
}

EDGE_CASE_NAMES = [
    'Comma, "Quote"/Slash\\',
    " padded ",
    "Île d'Été",
    "two\nlines\r\nand\ra tab\t",
    "",
    "NA",
    "#hash",
    "𝔃",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "..",
    ".",
    "x",
    "1,234",
    "2F",
    "1.5d",
    "0x1p3",
    "NaN",
    "inf",
    "1e999",
    "٣",
    "1_0",
    "\x0b7",
]
BAD_MONTHS = [
    "",
    "2019-13",
    "2019-00",
    "0000-01",
    "2019-1",
    "2019",
    "2019-03-01",
    "2019/03",
    "٢٠١٩-٠٣",
    "+2019-03",
]
BAD_DAYS = [
    "",
    "2019-02-29",
    "0000-01-01",
    "2019-3-1",
    "2019-03",
    "2019-03-01T00",
    "2019-03-01 x",
    "01/03/2019",
]
SDMX_CODES = dict(
    zip(
        COLUMNS["sdmx_obs"].split()[1:9],
        ["M", "LOCOSP", "IX", "_Z", "NOR", "IX", "_Z", "H"],
    )
)
HEADLINE_LABOUR_DIMENSIONS = {
    "characteristic": "Unemployment rate",
    "sex": "Both sexes",
    "age_group": "15 years and over",
    "statistic": "Estimate",
    "data_type": "Seasonally adjusted",
    "uom": "Percent",
}
HEADLINE_GDP_DIMENSIONS = {
    "naics": "All industries [T001]",
    "seasonal_adjustment": "Seasonally adjusted",
    "prices": "Chained (2015) crowns",
    "estimates": "Gross domestic product at basic prices",
}


def write_table(path, name, rows):
    schema = pa.schema(
        [(column, TYPES.get(column, pa.string())) for column in COLUMNS[name].split()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir, rows_by_table) -> str:
    for name, rows in rows_by_table.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


class SyntheticDataBuilder:
    """Build the source tables one geo at a time. Months are given as offsets from January 2020."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.rows = defaultdict(list)
        self.ids = count(1)

    def number(self, value):
        if self.random.random() < 0.012:
            return self.random.choice(BAD_NUMBERS)
        return self.random.choice(
            ["{:.2f}"] * 6 + [" {:.2f}\t\r\n", "{:+.3f}", "{:.2f}e0"]
        ).format(round(value, 2))

    def wave(self, month_offset, level, amplitude, noise=0.25):
        return level + amplitude * (
            math.sin(month_offset / 4) + self.random.gauss(0, noise)
        )

    def series(self, name, geo, months, level, amplitude, **labels):
        vector_id = next(self.ids)
        for month_offset in months:
            for _ in range(self.random.choice([1] * 12 + [2, 3])):
                period = self.random.choice(
                    [f"{month(month_offset)}"[:7]] * 9
                    + [f" {month(month_offset)}"[:8] + "\n"]
                )
                period = (
                    self.random.choice(BAD_MONTHS)
                    if self.random.random() < 0.01
                    else period
                )
                row = {
                    "geo": geo,
                    "ref_area": geo,
                    "ref_date": period,
                    "time_period": period,
                    "vector_id": vector_id,
                }
                self.rows[name].append(
                    {
                        **row,
                        **labels,
                        "obs_value": self.number(
                            self.wave(month_offset, level, amplitude)
                        ),
                    }
                )

    def statistics(self, geo, months, amplitude=1.0, labour=None):
        extended_months = range(months[0] - 14, months[-1] + 1)
        self.series(
            "cpi_cube",
            geo,
            extended_months,
            100,
            3 * amplitude,
            product="All-items",
            uom="2017=100",
        )
        self.series("cpi_cube", geo, months, 2, 1, product="All-items", uom="Percent")
        self.series(
            "labour_cube",
            geo,
            extended_months,
            7,
            amplitude,
            **HEADLINE_LABOUR_DIMENSIONS | (labour or {}),
        )
        self.series(
            "labour_cube",
            geo,
            extended_months,
            9,
            1,
            **HEADLINE_LABOUR_DIMENSIONS
            | {"age_group": "15 to 24 years", "data_type": "UNADJUSTED"},
        )
        self.series(
            "gdp_cube",
            geo,
            extended_months[12:],
            900,
            9 * amplitude,
            **HEADLINE_GDP_DIMENSIONS,
        )
        for naics, level in [
            ("Mining", 50),
            (' "MINING" ', 50),
            ("Énergie", 0),
            (None, 5),
        ]:
            self.series(
                "gdp_cube",
                geo,
                months[:8],
                level,
                0.01,
                **HEADLINE_GDP_DIMENSIONS | {"naics": naics},
            )

    def markets(self, geo, months, amplitude=1.0, policy_swing=1.0, noise=0.1):
        self.series("sdmx_obs", geo, months, 100, -2 * amplitude, **SDMX_CODES)
        self.series(
            "sdmx_obs",
            geo,
            months[:3],
            50,
            1,
            **SDMX_CODES | {"freq": "m", "activity": None},
        )
        for month_offset in range(months[0], months[-1] + 4):
            for day in (1, 9, 17, 28, 28):
                obs_date = month(month_offset).replace(day=day)
                date_template = self.random.choice(
                    BAD_DAYS if self.random.random() < 0.01 else ["{}", "{}", "\t{} "]
                )
                values = {
                    "static_atable_v39079": self.number(
                        round(
                            4
                            * (
                                2
                                + amplitude * policy_swing * math.sin(month_offset / 4)
                            )
                        )
                        / 4
                    ),
                    "v39079": self.number(9),
                    "yld_2y": self.number(
                        self.wave(month_offset, 0.5, amplitude, noise)
                    ),
                    "yld_10y": self.number(
                        self.wave(month_offset, 1, 0.2 * amplitude, noise)
                    ),
                    "vix": self.number(
                        self.wave(month_offset, 20, 5 * amplitude, noise)
                        + 25 * (self.random.random() < 0.02)
                    ),
                }
                for delay_days in self.random.choice(
                    [[0]] * 8 + [[0, 0], [0, 1], [400], [300, 2]]
                ):
                    received_at = datetime.combine(
                        obs_date, datetime.min.time()
                    ) + timedelta(days=delay_days, hours=23)
                    row = {
                        "geo": geo,
                        "obs_date": date_template.format(obs_date),
                        "received_at": received_at,
                        **values,
                    }
                    for name in ("policy_daily", "yields_daily", "volatility_daily")[
                        : 2 if month_offset % 17 == 3 else 3
                    ]:
                        self.rows[name].append(row)

    def area(self, geo, parent=None, bloc=None, population=1000):
        area_kind = "country" if parent is None else "province"
        self.rows["areas"].append(
            {
                "geo": geo,
                "area_kind": area_kind,
                "parent_geo": parent,
                "bloc": bloc,
                "population": population,
            }
        )

    def country(
        self,
        geo,
        months=range(-8, 36),
        amplitude=1.0,
        policy_swing=1.0,
        labour=None,
        **area_kwargs,
    ):
        self.statistics(geo, months, amplitude, labour)
        self.markets(geo, months, amplitude, policy_swing)
        self.area(geo, **area_kwargs)

    def geos(self):
        for i, geo in enumerate(EDGE_CASE_NAMES):
            amplitude = 1 if i % 3 else -1
            bloc = ["all", "North"][i > 1]
            self.country(
                geo, range(-8 + i, 36), amplitude, bloc=bloc, population=i * 500_000
            )
        self.country("Plain", bloc="North")
        for name in (
            "cpi_cube",
            "labour_cube",
            "gdp_cube",
            "sdmx_obs",
            "policy_daily",
            "yields_daily",
            "volatility_daily",
        ):
            self.rows[name] += [
                row | {"geo": "Twin", "ref_area": "Twin"}
                for row in self.rows[name]
                if row["geo"] == "Plain"
            ]
        self.area("Twin", bloc="North", population=None)
        self.country("Fixed rate", policy_swing=0, bloc="north")
        self.country("One month", range(4, 5))
        self.country("Two months", range(4, 6), policy_swing=9)
        self.country("Eighties", range(-366, -352))
        self.country("Unadjusted only", labour={"data_type": "Unadjusted", "sex": None})
        self.country(
            "Reworded",
            labour={"sex": "Total B", "statistic": "Point estimate", "uom": "%"},
        )
        for labels in (
            {"sex": "Total A"},
            {"statistic": "Estimated", "sex": "Total B"},
            {"sex": "Males", "uom": None},
        ):
            unadjusted_labels = HEADLINE_LABOUR_DIMENSIONS | {
                "statistic": "Point estimate",
                "uom": "%",
                "data_type": "Not seasonally adjusted",
            }
            self.series(
                "labour_cube",
                "Reworded",
                range(20),
                30,
                0,
                **unadjusted_labels | labels,
            )
        self.statistics("Antiquity", range(-24210, -24190))
        for uom, months, flag in [
            ("2002=100", range(-50, -15), None),
            ("1992=100", range(-80, -45), "t"),
            ("1986=100", range(-120, -100), "t"),
            ("2012=100", range(-30, 40), "t"),
            ("2020=100", range(30, 36), None),
        ]:
            self.series(
                "cpi_cube",
                "Reworded",
                months,
                140,
                2,
                product="All-items",
                uom=uom,
                terminated_flag=flag,
            )
        for period in (
            "2020-Q1",
            " 2020 ",
            "2020-q1",
            "2020-Q5",
            "2020-01-15",
            "2020-02-30",
            "0000",
        ):
            self.rows["sdmx_obs"].append(
                {
                    "ref_area": "Only polled",
                    **SDMX_CODES,
                    "time_period": period,
                    "obs_value": "1.",
                }
            )

    def hierarchy(self):
        chain = ["Plain", *(f"Level {depth}" for depth in range(1, 10))]
        for parent, child in zip(chain, chain[1:]):
            self.area(child, parent)
        self.markets("Level 3", range(0, 12))
        self.rows["policy_daily"] = [
            row for row in self.rows["policy_daily"] if row["geo"] != "Level 3"
        ]
        self.markets("Unregistered", range(0, 14))
        self.markets("Ring A", range(0, 14))
        parent_by_geo = {
            "Ring A": "Ring B",
            "Ring B": "Ring C",
            "Ring C": "Ring A",
            "Off ring": "Ring B",
            "Own parent": "Own parent",
        }
        parent_by_geo |= {
            "Under itself": "Own parent",
            "Orphan": "Unregistered",
            "Town": "Level 2",
        }
        for child, parent in parent_by_geo.items():
            self.area(child, parent, population=len(child))
        self.area("Deserted", "Plain", population=0)
        for geo in [*parent_by_geo, "Level 9", "Level 2", "Deserted", "Unregistered"]:
            self.statistics(geo, range(0, 12))

    def revisions(self):
        for cube in ("cpi", "labour", "gdp"):
            candidate_rows = [
                row
                for row in self.rows[f"{cube}_cube"]
                if row["geo"] in ("Reworded", "NA", "Two months", "Town")
            ]
            for row in self.random.sample(candidate_rows, 45):
                for _ in range(self.random.choice([1, 2, 3])):
                    revision = {
                        "revision_id": next(self.ids),
                        "cube_name": cube,
                        "geo": row["geo"],
                        "vector_id": self.random.choice([row["vector_id"]] * 9 + [-1]),
                        "ref_date": self.random.choice(
                            [row["ref_date"]] * 6 + ["2022-12", "2023-01", "n.d."]
                        ),
                        "is_deleted": self.random.random() < 0.2,
                        "obs_value": self.random.choice(
                            [self.number(self.random.uniform(5, 150))] * 5 + [".."]
                        ),
                        "released_at": datetime(
                            2024, 3, self.random.choice([9, 10, 11]), 2, 30
                        ),
                        "received_at": datetime(2024, 9, self.random.randint(1, 28)),
                    }
                    self.rows["cube_revisions"] += [revision] * self.random.choice(
                        [1, 1, 2]
                    )

    def registers(self):
        date_ranges = [
            (month(3), month(9)),
            (month(3), month(9)),
            (month(6), month(12)),
            (month(30), None),
            (month(9), month(2)),
        ]
        date_ranges += [
            (date(2021, 3, 15), date(2021, 5, 20)),
            (month(-200), month(-190)),
        ]
        recessions = [
            (geo, date_range)
            for geo in (*EDGE_CASE_NAMES[:5], "Plain", "Fixed rate", "Nowhere")
            for date_range in date_ranges
        ]
        recessions += [
            ("NA", (month(9), month(2))),
            ("Twin", (date(2020, 6, 5), date(2020, 6, 20))),
        ]
        for geo, (start, end) in recessions:
            self.rows["recessions"].append(
                {
                    "recession_id": next(self.ids),
                    "geo": geo,
                    "start_date": start,
                    "end_date": end,
                }
            )
        specs = [
            ("mixed", "a", 0.5, "vix_monthly", 1),
            ("mixed", "a", 0.5, "policy_rate_pct", -1),
            ("mixed", "a", 2.0, "policy_rate_pct", 1),
            ("mixed", "a", 2.0, "VIX_MONTHLY", 1),
            ("unknown", "a", 1.0, "arrears", 1),
            ("thin", "a", 0.0, "vix_monthly", 1),
        ]
        self.rows["index_specs"] = [
            dict(zip(COLUMNS["index_specs"].split(), spec)) for spec in specs
        ]

    def land(
        self, geo, dataset, payload, day=1, url=None, status=200, content_type=None
    ):
        file_id = next(self.ids)
        values = [
            file_id,
            geo,
            dataset,
            url or f"u{file_id}",
            datetime(2024, 1, day),
            status,
            content_type,
            payload,
        ]
        self.rows["landed_files"].append(
            dict(zip(COLUMNS["landed_files"].split(), values))
        )

    def as_csv(self, name, geo, headers):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=self.random.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(headers)
        geo_headers = {"GEO", "REF_AREA"} & set(headers)
        rows = [
            row
            for row in self.rows[name]
            if row.get("geo") == geo or (geo_headers and row.get("geo") == "Eighties")
        ]
        writer.writerows(
            [row.get(column) for column in headers.values()] for row in rows
        )
        return buffer.getvalue().encode()

    def downloads(self):
        cube_headers = {
            "VALUE": "obs_value",
            "REF_DATE": "ref_date",
            "GEO": "geo",
            "VECTOR": "vector_id",
        }
        labour_headers = {
            **cube_headers,
            "Labour force characteristics": "characteristic",
            "Statistics": "statistic",
        }
        gdp_headers = {
            **cube_headers,
            "North American Industry Classification System (NAICS)": "naics",
            "Prices": "prices",
        }
        gdp_headers |= {"Seasonal adjustment": "seasonal_adjustment"}
        full_layouts = {
            "cpi": {
                **cube_headers,
                "Products and product groups": "product",
                "UOM": "uom",
                "TERMINATED": "terminated_flag",
            },
            "labour": {
                **labour_headers,
                "Gender": "uom",
                "Sex": "sex",
                "Age group": "age_group",
                "Data type": "data_type",
            },
            "gdp": {**gdp_headers, "Estimates": "estimates"},
            "confidence": {
                "REF_AREA": "geo",
                "TIME": "geo",
                "TIME_PERIOD": "time_period",
                "OBS_VALUE": "obs_value",
            },
            "policy": {
                "V39079": "v39079",
                "date": "obs_date",
                "STATIC_ATABLE_V39079": "static_atable_v39079",
            },
            "yields": {
                "date": "obs_date",
                "BD.CDN.2YR.DQ.YLD": "yld_2y",
                "BD.CDN.10YR.DQ.YLD": "yld_10y",
            },
            "volatility": {"vix": "obs_date", "date": "vix"},
        }
        full_layouts["confidence"] |= {code.upper(): code for code in SDMX_CODES}
        sparse_layouts = full_layouts | {
            "labour": {
                **labour_headers,
                "Gender": "sex",
                "Seasonal adjustment": "data_type",
            },
            "gdp": gdp_headers,
            "confidence": {
                "Time period": "time_period",
                "Value": "obs_value",
                "FREQ": "freq",
            },
            "policy": {"date": "obs_date", "V39079": "static_atable_v39079"},
        }
        table_by_dataset = dict(zip(full_layouts, COLUMNS))
        for geo, layouts in [
            ("Plain", full_layouts),
            (EDGE_CASE_NAMES[0], sparse_layouts),
            (EDGE_CASE_NAMES[3], full_layouts),
            ("NA", full_layouts),
            ("#hash", sparse_layouts),
        ]:
            for dataset, headers in layouts.items():
                body = self.as_csv(table_by_dataset[dataset], geo, headers)
                if dataset in ("policy", "yields"):
                    preamble = b'\xef\xbb\xbf"About\n"OBSERVATIONS follow"\n \t"observations" \r\n\n'
                    body = preamble + body + b"\nEnd of table\n"
                if (geo, dataset) != ("#hash", "yields"):
                    self.land(
                        geo,
                        dataset,
                        (
                            build_archive({"a.txt": b"", "t.CSV": body, "u.csv": b"x"})
                            if layouts is full_layouts
                            else body
                        ),
                        5,
                    )
                self.land(
                    geo, dataset, body + b"1,2,3,4,5,6,7,8,9,10,11,12,13,14,15\n", 9
                )
        for day, source_geo in [
            (1, "Plain"),
            (1, "Plain"),
            (2, "Reworded"),
            (3, "Nowhere"),
            (4, "Reworded"),
        ]:
            self.land(
                "Plain",
                "cpi",
                self.as_csv("cpi_cube", source_geo, full_layouts["cpi"]).replace(
                    b"9", b"8", day * 9
                ),
                day,
            )

    def damaged_downloads(self):
        valid_archive = build_archive(
            {"t.csv": b"a,b\n" + b"1,2\n" * 9000}, zipfile.ZIP_STORED
        )
        for dataset, payload in [
            ("cpi", b""),
            ("cpi", b"\xef\xbb\xbf\r\n\n"),
            ("cpi", b"REF_DATE,VALUE,GEO,Products and product groups,UOM,TERMINATED"),
            ("gdp", b"P\xc9RIODE\n1\n"),
            ("gdp", b'a,b\n"open,2\n'),
            ("gdp", b"<html>\n</html>\n"),
            ("gdp", valid_archive[:-40]),
            ("gdp", valid_archive.replace(b"1,2\n", b"1,,\n", 1)),
            ("gdp", build_archive({"about.txt": b"nothing"})),
            ("gdp", build_archive({"t.csv": b"\xff"})),
            (
                "labour",
                b"REF_DATE,VALUE,GEO,Labour force characteristics,Sex,Statistics\n,,,,,Not seasonally adjusted\n",
            ),
            (
                "labour",
                b"Data type,Statistics,Statistics\nSeasonally adjusted,x,Seasonally adjusted\nSeasonally adjusted\n",
            ),
            ("policy", b"date,x\n2020-01-01,1\nOBSERVATIONS\n"),
            ("policy", b"date,x\nOBSERVATIONS\n\n"),
            ("policy", b"Date,V39079\n2020-01-01,1\n"),
            (
                "yields",
                b'a.b,date,a.b,date,\n1,2020-01-01,2,3,4\n5,1989-12-31\n""\nNA, 2020-01-02 \n',
            ),
            (
                "volatility",
                b"x,x\n2020-01-01,.\n2020-01-02,N/A\n2020-01-03,7\n" + b"9" * 200_000,
            ),
            ("volatility", b"a,b,c\n2020-01-01,1,2\n"),
            ("volatility", b"OBSERVATIONS\n2020-01-01\n"),
            (
                "volatility",
                b'd,v\r2020-01-01,1\r \t\r"2020-"01-02,"2"5\n" "\na"b,"c"d"\n',
            ),
            ("volatility", b'd,v\n2020-01-01,"1\n \n'),
            ("policy", b"about\rOBSERVATIONS\rdate,V39079\r2020-01-01,1\r"),
            ("weather", b"date,rain\n2020-01-01,1\n"),
        ]:
            self.land("Damaged", dataset, payload)
        self.land("Damaged", "gdp", b"a,b\n", content_type="Application/ZIP")
        self.land("Damaged", "gdp", None)
        self.land("Damaged", "gdp", b"a", status=None)

    def envelopes(self):
        def add_envelope(url, day=1, **fields):
            self.land(
                "Linked",
                "cpi",
                b" \x0b\n"[day - 1 :: 2]
                + json.dumps({"status": "SUCCESS"} | fields).encode(),
                day,
                url,
            )

        self.land("Linked", "cpi", b"a\n", 1, "data")
        self.land("Linked", "cpi", b"b\n", 2, "data")
        self.land("Linked", "cpi", b"c\n", 2, "data")
        self.land("Linked", "cpi", b"gone", 1, "broken", status=404)
        for hop in range(11):
            add_envelope(f"hop{hop}", object=f"hop{hop + 1}" if hop < 10 else "data")
        for url, target_url in [
            ("x", "y"),
            ("y", "z"),
            ("z", "x"),
            ("into", "x"),
            ("self", "self"),
            ("f", "broken"),
            ("n", "DATA"),
        ]:
            add_envelope(url, object=target_url)
        add_envelope("second", object=7, file="data")
        add_envelope("none", object="", file=None)
        add_envelope("refused", status="success", object="data")
        add_envelope("via", file="refused")
        add_envelope("vertical tab", day=2, object="data")
        add_envelope("half a letter", object="\ud800")
        for payload in (
            b'{"status": "SUCCESS", "ob',
            b'{"status": "SUCCESS", "object": "data"} x',
            b'{"a": "\xff"}',
            b"[1]",
            b"",
        ):
            self.land(
                "Linked", "cpi", payload, content_type="application/JSON; charset=utf-8"
            )


def build_archive(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


@cache
def tables(seed: int = 7) -> dict[str, list[dict]]:
    builder = SyntheticDataBuilder(seed)
    builder.geos()
    builder.hierarchy()
    builder.revisions()
    builder.registers()
    builder.downloads()
    builder.damaged_downloads()
    builder.envelopes()
    for rows in builder.rows.values():
        builder.random.shuffle(rows)
    return dict(builder.rows)
