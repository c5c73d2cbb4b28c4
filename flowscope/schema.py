"""Names shared by every job: the 76 flow features, header spellings and metric fields.

Flow statistics appear under three spellings: the canonical external names used in
capture headers and JSON messages (``Flow Bytes/s``), abbreviated or irregular header
spellings (``Flow Byts/s``, ``Init_Win_bytes_forward``) and our internal snake_case
column names (``flow_bytes_s``).  Everything internal uses snake_case; the external
spellings are translated at sources and sinks.
"""

from __future__ import annotations

import re

# The 76 flow features in model-input order, under their canonical external names.
CANONICAL_FEATURES: tuple[str, ...] = (
    "Flow Duration", "Total Fwd Packets", "Total Backward Packets",
    "Fwd Packets Length Total", "Bwd Packets Length Total", "Fwd Packet Length Max",
    "Fwd Packet Length Min", "Fwd Packet Length Mean", "Fwd Packet Length Std",
    "Bwd Packet Length Max", "Bwd Packet Length Min", "Bwd Packet Length Mean",
    "Bwd Packet Length Std", "Flow Bytes/s", "Flow Packets/s", "Flow IAT Mean",
    "Flow IAT Std", "Flow IAT Max", "Flow IAT Min", "Fwd IAT Total", "Fwd IAT Mean",
    "Fwd IAT Std", "Fwd IAT Max", "Fwd IAT Min", "Bwd IAT Total", "Bwd IAT Mean",
    "Bwd IAT Std", "Bwd IAT Max", "Bwd IAT Min", "Fwd PSH Flags", "Bwd PSH Flags",
    "Fwd URG Flags", "Bwd URG Flags", "Fwd Header Length", "Bwd Header Length",
    "Fwd Packets/s", "Bwd Packets/s", "Packet Length Min", "Packet Length Max",
    "Packet Length Mean", "Packet Length Std", "Packet Length Variance",
    "FIN Flag Count", "SYN Flag Count", "RST Flag Count", "PSH Flag Count",
    "ACK Flag Count", "URG Flag Count", "CWE Flag Count", "ECE Flag Count",
    "Down/Up Ratio", "Avg Packet Size", "Avg Fwd Segment Size", "Avg Bwd Segment Size",
    "Fwd Avg Bytes/Bulk", "Fwd Avg Packets/Bulk", "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk", "Bwd Avg Packets/Bulk", "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets", "Subflow Fwd Bytes", "Subflow Bwd Packets",
    "Subflow Bwd Bytes", "Init Fwd Win Bytes", "Init Bwd Win Bytes",
    "Fwd Act Data Packets", "Fwd Seg Size Min", "Active Mean", "Active Std",
    "Active Max", "Active Min", "Idle Mean", "Idle Std", "Idle Max", "Idle Min",
)


def snake_case(name: str) -> str:
    """Internal column name: lower case, each run of other characters replaced by ``_``."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


FEATURES: tuple[str, ...] = tuple(snake_case(n) for n in CANONICAL_FEATURES)
FEATURE_INDEX: dict[str, int] = {f: i for i, f in enumerate(FEATURES)}
CANONICAL_TO_FEATURE: dict[str, str] = dict(zip(CANONICAL_FEATURES, FEATURES))

LABEL = "label"
CANONICAL_LABEL = "Label"
BENIGN = "Benign"
PORT_HEADERS: tuple[str, ...] = ("Destination Port", "Dst Port")

# Header spellings found in capture CSV files and the canonical name each maps to:
# long names, abbreviated names and irregular names of the 76 features, the label
# and the destination port (129 spellings).
HEADER_ALIASES: dict[str, str] = {
    "Destination Port": "Destination Port",
    "Dst Port": "Destination Port",
    "Flow Duration": "Flow Duration",
    "Total Fwd Packets": "Total Fwd Packets",
    "Tot Fwd Pkts": "Total Fwd Packets",
    "Total Backward Packets": "Total Backward Packets",
    "Tot Bwd Pkts": "Total Backward Packets",
    "Total Length of Fwd Packets": "Fwd Packets Length Total",
    "TotLen Fwd Pkts": "Fwd Packets Length Total",
    "Total Length of Bwd Packets": "Bwd Packets Length Total",
    "TotLen Bwd Pkts": "Bwd Packets Length Total",
    "Fwd Packet Length Max": "Fwd Packet Length Max",
    "Fwd Pkt Len Max": "Fwd Packet Length Max",
    "Fwd Packet Length Min": "Fwd Packet Length Min",
    "Fwd Pkt Len Min": "Fwd Packet Length Min",
    "Fwd Packet Length Mean": "Fwd Packet Length Mean",
    "Fwd Pkt Len Mean": "Fwd Packet Length Mean",
    "Fwd Packet Length Std": "Fwd Packet Length Std",
    "Fwd Pkt Len Std": "Fwd Packet Length Std",
    "Bwd Packet Length Max": "Bwd Packet Length Max",
    "Bwd Pkt Len Max": "Bwd Packet Length Max",
    "Bwd Packet Length Min": "Bwd Packet Length Min",
    "Bwd Pkt Len Min": "Bwd Packet Length Min",
    "Bwd Packet Length Mean": "Bwd Packet Length Mean",
    "Bwd Pkt Len Mean": "Bwd Packet Length Mean",
    "Bwd Packet Length Std": "Bwd Packet Length Std",
    "Bwd Pkt Len Std": "Bwd Packet Length Std",
    "Flow Bytes/s": "Flow Bytes/s",
    "Flow Byts/s": "Flow Bytes/s",
    "Flow Packets/s": "Flow Packets/s",
    "Flow Pkts/s": "Flow Packets/s",
    "Flow IAT Mean": "Flow IAT Mean",
    "Flow IAT Std": "Flow IAT Std",
    "Flow IAT Max": "Flow IAT Max",
    "Flow IAT Min": "Flow IAT Min",
    "Fwd IAT Total": "Fwd IAT Total",
    "Fwd IAT Tot": "Fwd IAT Total",
    "Fwd IAT Mean": "Fwd IAT Mean",
    "Fwd IAT Std": "Fwd IAT Std",
    "Fwd IAT Max": "Fwd IAT Max",
    "Fwd IAT Min": "Fwd IAT Min",
    "Bwd IAT Total": "Bwd IAT Total",
    "Bwd IAT Tot": "Bwd IAT Total",
    "Bwd IAT Mean": "Bwd IAT Mean",
    "Bwd IAT Std": "Bwd IAT Std",
    "Bwd IAT Max": "Bwd IAT Max",
    "Bwd IAT Min": "Bwd IAT Min",
    "Fwd PSH Flags": "Fwd PSH Flags",
    "Bwd PSH Flags": "Bwd PSH Flags",
    "Fwd URG Flags": "Fwd URG Flags",
    "Bwd URG Flags": "Bwd URG Flags",
    "Fwd Header Length": "Fwd Header Length",
    "Fwd Header Len": "Fwd Header Length",
    "Bwd Header Length": "Bwd Header Length",
    "Bwd Header Len": "Bwd Header Length",
    "Fwd Packets/s": "Fwd Packets/s",
    "Fwd Pkts/s": "Fwd Packets/s",
    "Bwd Packets/s": "Bwd Packets/s",
    "Bwd Pkts/s": "Bwd Packets/s",
    "Min Packet Length": "Packet Length Min",
    "Pkt Len Min": "Packet Length Min",
    "Max Packet Length": "Packet Length Max",
    "Pkt Len Max": "Packet Length Max",
    "Packet Length Mean": "Packet Length Mean",
    "Pkt Len Mean": "Packet Length Mean",
    "Packet Length Std": "Packet Length Std",
    "Pkt Len Std": "Packet Length Std",
    "Packet Length Variance": "Packet Length Variance",
    "Pkt Len Var": "Packet Length Variance",
    "FIN Flag Count": "FIN Flag Count",
    "FIN Flag Cnt": "FIN Flag Count",
    "SYN Flag Count": "SYN Flag Count",
    "SYN Flag Cnt": "SYN Flag Count",
    "RST Flag Count": "RST Flag Count",
    "RST Flag Cnt": "RST Flag Count",
    "PSH Flag Count": "PSH Flag Count",
    "PSH Flag Cnt": "PSH Flag Count",
    "ACK Flag Count": "ACK Flag Count",
    "ACK Flag Cnt": "ACK Flag Count",
    "URG Flag Count": "URG Flag Count",
    "URG Flag Cnt": "URG Flag Count",
    "CWE Flag Count": "CWE Flag Count",
    "CWE Flag Cnt": "CWE Flag Count",
    "ECE Flag Count": "ECE Flag Count",
    "ECE Flag Cnt": "ECE Flag Count",
    "Down/Up Ratio": "Down/Up Ratio",
    "Average Packet Size": "Avg Packet Size",
    "Pkt Size Avg": "Avg Packet Size",
    "Avg Fwd Segment Size": "Avg Fwd Segment Size",
    "Fwd Seg Size Avg": "Avg Fwd Segment Size",
    "Avg Bwd Segment Size": "Avg Bwd Segment Size",
    "Bwd Seg Size Avg": "Avg Bwd Segment Size",
    "Fwd Avg Bytes/Bulk": "Fwd Avg Bytes/Bulk",
    "Fwd Byts/b Avg": "Fwd Avg Bytes/Bulk",
    "Fwd Avg Packets/Bulk": "Fwd Avg Packets/Bulk",
    "Fwd Pkts/b Avg": "Fwd Avg Packets/Bulk",
    "Fwd Avg Bulk Rate": "Fwd Avg Bulk Rate",
    "Fwd Blk Rate Avg": "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk": "Bwd Avg Bytes/Bulk",
    "Bwd Byts/b Avg": "Bwd Avg Bytes/Bulk",
    "Bwd Avg Packets/Bulk": "Bwd Avg Packets/Bulk",
    "Bwd Pkts/b Avg": "Bwd Avg Packets/Bulk",
    "Bwd Avg Bulk Rate": "Bwd Avg Bulk Rate",
    "Bwd Blk Rate Avg": "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets": "Subflow Fwd Packets",
    "Subflow Fwd Pkts": "Subflow Fwd Packets",
    "Subflow Fwd Bytes": "Subflow Fwd Bytes",
    "Subflow Fwd Byts": "Subflow Fwd Bytes",
    "Subflow Bwd Packets": "Subflow Bwd Packets",
    "Subflow Bwd Pkts": "Subflow Bwd Packets",
    "Subflow Bwd Bytes": "Subflow Bwd Bytes",
    "Subflow Bwd Byts": "Subflow Bwd Bytes",
    "Init_Win_bytes_forward": "Init Fwd Win Bytes",
    "Init Fwd Win Byts": "Init Fwd Win Bytes",
    "Init_Win_bytes_backward": "Init Bwd Win Bytes",
    "Init Bwd Win Byts": "Init Bwd Win Bytes",
    "act_data_pkt_fwd": "Fwd Act Data Packets",
    "Fwd Act Data Pkts": "Fwd Act Data Packets",
    "min_seg_size_forward": "Fwd Seg Size Min",
    "Fwd Seg Size Min": "Fwd Seg Size Min",
    "Active Mean": "Active Mean",
    "Active Std": "Active Std",
    "Active Max": "Active Max",
    "Active Min": "Active Min",
    "Idle Mean": "Idle Mean",
    "Idle Std": "Idle Std",
    "Idle Max": "Idle Max",
    "Idle Min": "Idle Min",
    "Label": "Label",
}

# The 13 per-batch traffic metrics the monitor stores, alerts on and charts.
COUNT_METRICS: tuple[str, ...] = (
    "total_flows", "attack_count", "benign_count",
    "syn_flags", "ack_flags", "rst_flags", "fin_flags", "psh_flags",
)
RATE_METRICS: tuple[str, ...] = (
    "flow_packets_s", "flow_bytes_s", "fwd_pkt_len_max", "bwd_pkt_len_max", "flow_duration",
)
METRICS: tuple[str, ...] = COUNT_METRICS + RATE_METRICS

# Fields of an alert notification, in the order they are printed.
ALERT_FIELDS: tuple[str, ...] = (
    "total_flows", "attack_count", "fwd_pkt_len_max", "flow_duration", "flow_packets_s",
    "flow_bytes_s", "syn_flags", "rst_flags", "ack_flags", "fin_flags", "psh_flags",
)

# Metric-point columns as stored by the monitor.
POINT_KEYS: tuple[str, ...] = ("time", "source", "run_id", "batch_id")
POINT_COLUMNS: tuple[str, ...] = POINT_KEYS + METRICS
