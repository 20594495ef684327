"""Filtering of web addresses by rules and a learned classifier.

An address is judged by the longest rule that fits it, a host with its
subdomains and the start of a path. Where no rule fits, a logistic regression on
hashed character n-grams of host and path decides. It is trained on a small
table of labelled addresses, by default the one below.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamsift.llm.tables import replace_columns
from spamsift.sources.tables import read

GRAM_SIZES = (3, 4, 5)
WEIGHTS = 1 << 18
PENALTY = 0.001
# Weight of the path's n-grams beside those of the host: a bad host serves
# harmless-looking paths too.
PATH_SHARE = 0.5

# Letters and bytes beyond ASCII stay, digits are all alike, the rest separates.
EVENED = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b >= 128 else 48 if 48 <= b <= 57 else 32 for b in range(128)) + bytes(range(128, 256))

# Rules as (host, start of the path, verdict).
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))

# Made-up addresses, labelled by what such hosts and paths usually offer:
# gambling, pills, adult content, advertising, spam and malware are blocked.
BLOCKED = """
lucky-casino.example/slots  royal-casino-bonus.example/join  casinoking.example/play  online-casino24.example/free-spins  vegas-slots.example/jackpot
best-betting-odds.example/live  sportsbet-tips.example/today  bet-now.example/football  freebet.example/claim  poker-room.example/signup  bingo-jackpots.example/win
win-a-prize.example/claim-now  you-win.example/lottery  mega-lotto.example/results
discount-pills.example/buy  cheapmeds.example/no-prescription  online-pharmacy-rx.example/order  diet-pills.example/lose-weight-fast  cheap-viagra.example/buy  pill-shop.example/order
adult-videos.example/watch  xxx-tube.example/hot  adult-dating.example/girls  porn-clips.example/free  sexcams.example/live  hot-singles.example/meet  nude-pics.example/gallery  adultfriends.example/chat
ads.clickserver.example/banner  adserver.example/click?id=1  ad-network.example/pixel  tracking-pixel.example/track  popup-ads.example/show  trackers.example/collect  adtrack.example/t/click  click-tracker.example/redirect
spam-links.example/page  seo-spam.example/backlinks  linkfarm.example/links  content-farm.example/article-spinner  buy-backlinks.example/cheap  spammy.example/comment  doorway-farm.example/keywords
free-cracks.example/keygen  warez.example/download-full  cracked-software.example/serial  torrent-warez.example/movies  malware-download.example/setup.exe  free-virus-scan.example/install.exe
fast-payday-loans.example/apply  easy-cash-loans.example/no-credit-check  get-rich-quick.example/secret  bitcoin-doubler.example/invest  crypto-giveaway.example/claim  replica-watches.example/cheap
account-verify-login.example/secure/update  paypa1-login.example/verify  free-gift-cards.example/survey  cheap-handbags.example/outlet  miracle-cure.example/buy-now
"""
ALLOWED = """
daily-herald.example/news/2021/04  citynews.example/politics/election  weather.example/forecast/berlin  theguardpost.example/world/europe  radio-north.example/programme/archive  tribune.example/opinion/letters
university.example/department/history  college-library.example/catalogue/books  openlectures.example/course/algebra  school-district.example/calendar  research-institute.example/publications/report  physics-lab.example/people
encyclopedia.example/wiki/Thermodynamics  dictionary.example/definition/house  history-notes.example/articles/railways  museum.example/exhibition/paintings  translation-forum.example/thread/1204
docs.framework.example/en/latest/tutorial  developer-blog.example/posts/testing  code-hosting.example/project/readme  python-notes.example/lists  linuxhandbook.example/shell  database-guide.example/indexes  support.software.example/manual
recipes.example/soup/tomato  gardening-tips.example/roses  travel-stories.example/norway/fjords  hiking-trails.example/alps  bookreviews.example/novel/summer  filmcritic.example/review/the-lighthouse  cooking-at-home.example/bread
townhall.example/services/parking  ministry-of-health.example/guidelines  parliament.example/bills/2019  court.example/decisions  national-statistics.example/population  police.example/contact  tax-office.example/forms
hospital.example/patients/visiting  medical-journal.example/abstract/diabetes  pharmacy-board.example/standards  nutrition-science.example/vitamins  adult-education.example/courses/evening
football-club.example/fixtures  chess.example/openings/sicilian  athletics-results.example/marathon  cycling.example/tour/stage-4  orchestra.example/concerts  theatre.example/tickets
mybakery.example/about  carpenter-and-sons.example/contact  furniture.example/tables/oak  bicycles.example/repair  hotel-seaview.example/rooms  restaurant-lion.example/menu  electronics-store.example/cameras  bank.example/branches
blog.anna.example/2018/summer-holiday  photos-by-tom.example/albums/lake  notes.example/en/4821  stories.example/fr/193.html  journal.example/de/77?page=2  letters.example/es/1520#top  thinking.example/en/12/  mountain-hut.example/en/905  tinyhouse.example/fr/2210
the-other-side.example/en/7012  station-house.example/de/311.html  heathen.example/es/88  nation.example/en/650?ref=x  weathered.example/en/5301  onthehill.example/fr/49/  internet-archive.example/details/newspapers
"""


# Paths that addresses of either kind have.
COMMON = """/ /en/4821 /fr/193.html /de/77?page=2 /es/1520#top /index.html /en/12/ /about /de/905 /fr/2210/ /es/88.html /en/7012?ref=x /home /2020/05/31 /page/3"""


def labelled_addresses() -> list[tuple[str, int]]:
    """(address, 1 to block or 0), every host with its own path and a common one."""
    common = cycle(COMMON.split())
    return [(f"http://{own}", label) for addresses, label in ((BLOCKED, 1), (ALLOWED, 0)) for address in addresses.split()
            for own in (address, address.split("/")[0] + next(common))]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first `://`: the host up to `/`, `?` or `#`, with A-Z
    lower-cased, and from there the path up to `?` or `#`. Both are empty for
    null and for text without `://`."""
    def part(k: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def grams(text: str) -> np.ndarray:
    """The places of the different n-grams of a text in the table of weights."""
    letters = np.frombuffer(b" " + text.encode().translate(EVENED) + b" ", np.uint8).astype(np.uint64)
    found = []
    for size in GRAM_SIZES:
        hashed = np.full(max(len(letters) - size + 1, 0), size, np.uint64)
        for k in range(size):
            hashed = (hashed ^ letters[k:k + len(hashed)]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        found.append(hashed)
    return np.unique(np.concatenate(found) % np.uint64(WEIGHTS // 2)).astype(np.int64)


def features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The weights that an address uses and how much each counts. Host and path
    have weights of their own; a long part counts no more than a short one."""
    parts = grams(host), grams(path) + WEIGHTS // 2
    return np.concatenate(parts), np.repeat([1 / max(len(parts[0]), 1) ** 0.5, PATH_SHARE / max(len(parts[1]), 1) ** 0.5], list(map(len, parts)))


@dataclass(frozen=True)
class AddressModel:
    weights: np.ndarray
    bias: float

    def score(self, host: str, path: str) -> float:
        """The probability that an address should be blocked."""
        used, shares = features(host, path)
        return float(1 / (1 + np.exp(-(self.weights[used] @ shares + self.bias))))


def split_address(url: str) -> tuple[str, str]:
    """Host and path of one address, as `host_and_path` gives them."""
    rest = url.partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(str.maketrans(ascii_uppercase, ascii_lowercase)), slash + path


def learn_addresses(labelled: list[tuple[str, int]], penalty: float = PENALTY) -> AddressModel:
    """Logistic regression by Newton's method. The weights are sums over the few
    labelled addresses, so one unknown for each address is solved for."""
    rows = np.zeros((len(labelled), WEIGHTS), np.float32)
    for row, (url, _) in zip(rows, labelled):
        used, shares = features(*split_address(url))
        row[used] = shares
    labels = np.array([label for _, label in labelled], float)
    alike = (rows @ rows.T).astype(float)
    own, bias = np.zeros(len(labels)), 0.0
    for _ in range(100):
        chance = 1 / (1 + np.exp(-(alike @ own + bias)))
        spread = np.maximum(chance * (1 - chance), 1e-9)
        # Both conditions of the optimum, for the addresses and for the bias.
        system = np.block([[alike * spread[:, None] + penalty * len(labels) * np.eye(len(labels)), spread[:, None]], [np.ones(len(labels)), 0.0]])
        step = np.linalg.solve(system, [*(labels - chance - penalty * len(labels) * own), -own.sum()])
        own, bias = own + step[:-1], bias + step[-1]
        if np.abs(step).max() < 1e-9:
            break
    return AddressModel((own @ rows).astype(np.float32), float(bias))


def longest_rule(host: Column, path: Column, rules: tuple) -> tuple[Column, Column]:
    """The rule that fits, as host and path in one, and its verdict; else nulls.
    The rules are a short list that goes into the plan."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_host, start, says in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]))):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(start)
        rule, verdict = F.when(fits, own_host + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judge_addresses(df: DataFrame, model: AddressModel, rules: tuple = RULES, url: str = "url") -> DataFrame:
    """Adds host, path, rule, verdict (`allow` or `block`) and score, the model's
    probability of `block`, to every row.

    Null and malformed addresses have an empty host and path and are judged by
    the model like all others. Input columns of these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(*address) for address in zip(host, path)], dtype=float)

    host, path = host_and_path(df[url])
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    scored = replace_columns(df, host=host, path=path).withColumn("__score", score("host", "path"))
    return replace_columns(scored, rule=rule, verdict=F.coalesce(verdict, F.when(F.col("__score") >= 0.5, "block").otherwise("allow")),
                           score=F.col("__score")).drop("__score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return judge_addresses(pages, learn_addresses(labelled_addresses())).select("page_id", "host", "path", "rule", "verdict", "score")
