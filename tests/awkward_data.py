"""Small edge-case tables. All data, including the corrupted files, is synthetic test data."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 3, 8, 22)

LABELS = [
    *["Benign"] * 12,
    " normal\t",
    "\u3000BENIGNO\xa0",
    "\u2003benign\x85",
    "Flood",
    "flood ",
    "Flood",
    "Injeção",
    'say "hi", twice\r\nand\ragain\n',
    "benign2",
    "",
    "  ",
    None,
]
HOSTS = [*["10.0.0.1"] * 4, "10.0.0.2", "10.0.0.2 ", "fe80::1", "FE80::1", "", None]
SOURCE_FILES = [
    *["plain.csv", "PLAIN.csv", "header_only.csv", "surplus.csv"],
    *["007", "a/b=c", "", None],
]
SENSOR_TIMES = [
    "2024-03-10 02:30:00",
    "2024-03-10T02:59:59",
    "3/9/2024 8:05",
    "03/11/2024 00:00:01",
    "1970-01-01 00:02:39",
    "26/02/2024 08:05:00",
    "2/30/2024 1:00",
    "2024-03-09",
    "no clock",
    "",
    None,
]

HEADER = "Dst Port,Protocol,Timestamp,Tot Fwd Pkts,Flow Byts/s,Label"
CSV_FILES = {
    "plain.csv": (
        f"{HEADER}\n"
        "80,6,10/03/2024 02:30:00,3,1.5,Benign\n"
        "80,6,10/03/2024 02:30:00,3,1.5,Benign\n"
        "\n"
        "443,6.0,4/3/2024 8:05,1.5250E+04,Infinity, Flood \n"
        "-9223372036854775808,+17,2024-03-09 23:59:59,NaN,-Infinity,NaN\n"
        "9007199254740993,,31/02/2024 08:00:00,,NaN,\n"
        "22,6\n"
    ),
    "day+2 [copy] 100%25 {a,b}.csv": (
        'Label,"Note, free",Timestamp,Dst Port,Source File,Flow ID,Src Port\n'
        '"Web, ""stored""","'
        + "long, " * 5000
        + '",02/25/2024 10:00,"53",other.bin,"",443.0\n'
        'normal,,9/3/2024 1:02:03,7,,"cut sho\n'
    ),
    "windows.csv": (
        '\ufeff"DST PORT", PROTOCOL ,protocol,LABEL\r\n1,6,TCP,Flood\r\n\r\n2,17,UDP,\r\n'
    ),
    "texts_only.csv": ",Label,Duração\n0,Flood,x\n,Label,Duração\n \n",
    "header_only.csv": f"{HEADER}\n",
    "empty.csv": "",
    "surplus.csv": f"{HEADER}\n1,6,,1,1,Benign\n1,6,,1,1,Benign,\nx,6,,1,1,Benign,more\n",
    "header_again.csv": f"{HEADER}\n1,6,,1,1,Benign\n{HEADER}\n{HEADER}\n",
    "bad_numbers.csv": (
        "Flow Byts/s,Dst Port,Label\n"
        "1,9223372036854775808,a\n1,6.5,a\n1,Infinity,a\n1d,6,a\nmany,many,a\n1,1e-30,a\n.5,5.,a\n"
    ),
    "UPPER.CSV": f"{HEADER}\n1,6,,1,1,Benign\n",
    "upload.csv.tmp": f"{HEADER}\n1,6,,1,1,Benign\n",
    "old/plain.csv": f"{HEADER}\n1,6,,1,1,Benign\n",
}


def _random_numeric_values(rng, schema):
    choices = {
        pa.int64(): [0, 0, 1, 2, 3, 40, 1_500, 2_000_000, -1, None],
        pa.int32(): [*range(18), 443, 443, 443, None, None],
        pa.float64(): [
            0.0,
            0.5,
            1.0,
            1.5,
            1 / 3,
            1e-7,
            1e18,
            math.nan,
            math.inf,
            -math.inf,
            None,
        ],
    }
    return {
        field.name: rng.choice(choices[field.type])
        for field in schema
        if field.type in choices
    }


def _generate_flows(rng, schema):
    flows = [
        _random_numeric_values(rng, schema)
        | {
            "timestamp": START + timedelta(seconds=rng.randrange(60 * 3600)),
            "dst_port": rng.choice([53] * 10 + [*range(20), 100, None]),
            "bwd_urg_flags": rng.choice([0, None]),
            "ece_flag_cnt": 7,
            "idle_std": math.nan,
            "label": rng.choice(LABELS),
            "source_file": rng.choice(SOURCE_FILES),
            "flow_id": rng.choice(["a", " b ", "NaN", "#c\\", None]),
            "src_ip": rng.choice(HOSTS),
            "src_port": rng.choice(["443", "443.0", "80", "", None]),
            "dst_ip": rng.choice(HOSTS),
        }
        for _ in range(150)
    ]
    null_count_flow = flows[0] | {"tot_fwd_pkts": 5, "tot_bwd_pkts": None}
    flows += [
        null_count_flow,
        null_count_flow | {"tot_fwd_pkts": None, "tot_bwd_pkts": 5},
    ]
    flows += [
        flows[1] | {"label": "Flood", "timestamp": datetime(2024, 3, 10, 2, 30)}
    ] * 70
    flows += [flow | {"timestamp": None} for flow in flows[2:8]] + [{}]
    flows += [{"timestamp": datetime(2024, 2, 29, 23, 59, 59), "label": "Benign"}]
    flows += [{"label": "Only undated"}]
    row_ids = [-(2**63), -5, 2**63 - 1, *range(len(flows) - 3)]
    return [flow | {"row_id": row_id} for row_id, flow in zip(row_ids, flows)]


def _generate_sensor_records(rng, schema):
    records = [
        _random_numeric_values(rng, schema)
        | {
            "record_id": record_id,
            "sent_at": START + timedelta(minutes=20 * record_id),
            "sensor": rng.choice(["north", "north", "south", ""]),
            "timestamp": rng.choice(SENSOR_TIMES),
            "dst_ip": rng.choice(HOSTS),
            "label": rng.choice(LABELS),
        }
        for record_id in range(150)
    ]
    return records + records[:20] + [records[3]] * 60


def _generate_scores(rng):
    probability_samplers = {
        1: lambda: rng.random(),
        2: lambda: rng.choice([0.0, -0.0, 0.07, 0.29, 0.57, 0.58, 1.0, 1.5, -2.0]),
        3: lambda: 0.18,
        4: lambda: None,
        5: lambda: rng.choice([0.2, 0.9] * 20 + [math.nan, math.inf]),
        6: lambda: 0.5 + rng.random() * 1e-12,
        99: lambda: 0.5,
    }
    return [
        {
            "row_id": rng.choice([rng.randrange(240), rng.randrange(240), 11]),
            "detector_id": detector_id,
            "scored_at": START + timedelta(minutes=rng.randrange(5000)),
            "flagged": detector_id != 3 and rng.random() < 0.4,
            "probability": sample_probability(),
        }
        for detector_id, sample_probability in probability_samplers.items()
        for _ in range(1 if detector_id == 99 else 120)
    ] + [{"row_id": 10**9, "detector_id": 7, "scored_at": START, "flagged": True}]


def _generate_detectors():
    names = [
        ("a", "forest"),
        ("a", 'say "x".ü'),
        ("b", "flat"),
        ("b", "rules"),
        ("", "nan"),
    ]
    names += [("", "crowded"), ("c", "lost")]
    return [
        {"detector_id": detector_id, "trial": trial, "model_name": name}
        for detector_id, (trial, name) in enumerate(names, start=1)
    ]


def _generate_csv_tables():
    files, lines = [], []
    for file_id, (path, text) in enumerate(CSV_FILES.items()):
        header, *data_lines = text.split("\n")[:-1] or [None]
        landed_at = START - timedelta(hours=file_id)
        files.append(
            {
                "file_id": file_id,
                "file_path": path,
                "landed_at": landed_at,
                "header_line": header,
            }
        )
        lines += [{"file_id": file_id, "line_text": line} for line in data_lines]
    return files, [line | {"line_id": 3 * index} for index, line in enumerate(lines)]


def write_tables(output_dir, schemas_from, empty=False):
    def read_schema(name):
        return pq.read_schema(schemas_from / f"{name}.parquet").remove_metadata()

    rng = random.Random(7)
    files, lines = _generate_csv_tables()
    tables = {
        "network_flows": _generate_flows(rng, read_schema("network_flows")),
        "flow_history": [{"history_id": 1, "timestamp": START}, {"history_id": 2}],
        "sensor_flows": _generate_sensor_records(rng, read_schema("sensor_flows")),
        "detector_scores": _generate_scores(rng),
        "detectors": _generate_detectors(),
        "csv_files": files,
        "csv_lines": lines,
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist([] if empty else rows, read_schema(name))
        pq.write_table(table, output_dir / f"{name}.parquet")
