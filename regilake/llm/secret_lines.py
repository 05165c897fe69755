"""Lines with marked secrets, from which the secret tagger is trained.

«...» marks a secret.  $P stands for a password, $T for a random token, $L for a
long one, $X for random hexadecimal digits, $B for a line of a key file, $N for a
name, $D for digits and $W for ordinary words.  All values are made up.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

LINES = """
DB_PASSWORD=«$P»
export $N_SECRET_ACCESS_KEY=«$L»
aws_secret_access_key = «$L»
password: «$P»
  passwd: "«$P»"
$W password: «$P» $W
"password": "«$P»",
pwd = '«$P»'
"client_secret": "«$T»",
"private_key_id": "«$X»",
"accessToken":"«$L»"
String pwd = "«$P»";
const apiKey = '«$T»';
auth_token: '«$T»'
Authorization: Bearer «$L.$L.$L»
curl -H "X-Api-Key: «$T»" https://api.$N.com/v1/$N
postgres://$N:«$P»@db.$N.com:5432/$N
mongodb+srv://$N:«$P»@cluster0.$N.net/test
redis://:«$P»@10.0.0.$D:6379/0
https://$N:«$P»@git.$N.org/$N/$N.git
git clone https://«ghp_$T»@github.com/$N/$N
slack_bot = "«xoxb-$D-$D-$T»"
stripe.api_key = "«sk_live_$T»"
maps key «AIza$T$D» $W
SENDGRID «SG.$T.$L»
-----BEGIN RSA PRIVATE KEY----- «$B $B $B $B» -----END RSA PRIVATE KEY-----
-----BEGIN OPENSSH PRIVATE KEY----- «$B $B $B» -----END OPENSSH PRIVATE KEY-----
machine $N.com login $N password «$P»
mysql -u root --password «$P» $N
PGPASSWORD=«$P» psql -h localhost
$W the password is «$P» $W
$W my login is $N and the password «$P» , $W
$W use the token «$T» $W
$W log in with the key «$X» $W
Set-Cookie: session=«$L»; Path=/
AccountKey=«$L==»;EndpointSuffix=core.$N.net
SECRET_KEY = '«$L»'
<add key="Password" value="«$P»" />
encryption_key: «$X»
credentials = ("$N", "«$P»")
otp seed «$T» $W
$W $W $W
$W, $W. $W: $W
$W-$W ($W) $W
$W%%% $W### $W*** $W&&& $W$$$ $W
$W!! $W!! $W!! $W.!! $W!! $W,!! $W
$W%%% $W%%% $W### $W,&&& $W*** $W.$$$ $W%%%
$W!!! *** $W ### ... $W %%% $W???
$W | $W | $W | $D | $W
$W*** $W &&& +$D ($D) $D-$D%%% $W### $W&&& $W
$W é $W ñ $W ü $W ß $W ø
$W (+$D $D-$D) $W
$W $D-$D-$D $W $N@$N.com $W
commit $X
Merge commit '$X' into $N
sha256:$X
md5 = $X
checksum $X  $N.tar.gz
integrity: "sha512-$L=="
ETag: "$X"
image: $N/$N@sha256:$X
id = "$X-$D-$X"
request_id=$X
uuid: $D-$D-$D-$D
ssh-rsa $B $B $N@$N
data:image/png;base64,$B$B
-----BEGIN CERTIFICATE----- $B $B $B -----END CERTIFICATE-----
-----BEGIN PUBLIC KEY----- $B $B -----END PUBLIC KEY-----
password = os.environ["$N_PASSWORD"]
password: required
"password": "",
token = get_token($N)
secret = None
primary key = $N_id
$W password must have at least $D characters $W
max_tokens = $D
key: $N
version = "$D.$D.$D"
url = "https://www.$N.com/$N/$N-$N-$D.html"
src="/static/js/$N-$N.$D.min.js"
phone: +$D $D $D $W
$W call $D $W
card $D $W
$W invoice no. $D dated $D-$D-$D $W
contact $N.$N$D@$N.com $W
date: $D-$D-$DT$D:$D:$DZ
from 10.0.$D.$D to 192.168.$D.$D port $D
width: $Dpx; colour: #$D
def $N_$N_$N(self, $N_id):
import { $N$N } from "./$N/$N";
isbn $D-$D-$D-$D
doi:$D.$D/$N.$D
$N = "$W"
title: "$W $W"
author: $N $N , published: $D
""".strip().splitlines()

SYLLABLES = (
    "ba be bi bo ca ce co da de di do el en er es fa fe ga ge ha he in ing ion la le li lo ma me mi mo na ne "
    "ni no on or pa pe po ra re ri ro sa se si so sta ta te ter ti to tion un va ve vi wa we wo ly ment "
    "a i o y é è ê ré ção ció ñ ó í ü ß ä ø sch pf ch str th en er the and"
).split()


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def _password(rng: random.Random) -> str:
    if rng.random() < 0.5:
        joined = rng.choice(["", "", "-", "_"]).join(_word(rng) for _ in range(2))
        return joined.title() + str(rng.randint(0, 9999)) + rng.choice(["", "", "!", "#", "$", "?"])
    return "".join(rng.choices(string.ascii_letters + string.digits + "!#%*-_+", k=rng.randint(8, 20)))


def _value(kind: str, rng: random.Random) -> str:
    mixed = string.ascii_letters + string.digits
    if kind == "P":
        return _password(rng)
    if kind == "T":
        return "".join(rng.choices(mixed, k=rng.randint(16, 36)))
    if kind == "L":
        return "".join(rng.choices(mixed + "+/_-", k=rng.randint(32, 64)))
    if kind == "X":
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 12, 16, 32, 40, 64])))
    if kind == "B":
        return "".join(rng.choices(mixed + "+/", k=64))
    if kind == "N":
        return rng.choice([str.lower, str.lower, str.title, str.upper])(_word(rng))
    if kind == "D":
        return str(rng.randint(0, 10 ** rng.randint(1, 16)))
    words = [_word(rng) for _ in range(rng.randint(2, 9))]
    return rng.choice([str.lower] * 6 + [str.capitalize] * 3 + [str.upper])(" ".join(words))


def marked_line(line: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A line with its values filled in, and where its secrets stand."""
    text, places, start = "", [], 0
    at = 0
    while at < len(line):
        char = line[at]
        if char == "$" and line[at + 1 : at + 2] in tuple("PTLXBNDW"):
            text += _value(line[at + 1], rng)
            at += 1
        elif char == "«":
            start = len(text)
        elif char == "»":
            places.append((start, len(text)))
        else:
            text += char
        at += 1
    return text, places


def marked_lines(rounds: int, seed: int = 3) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Every line ``rounds`` times with new values; half of them between ordinary words."""
    rng = random.Random(seed)
    for _ in range(rounds):
        for line in LINES:
            yield marked_line(f"$W {line} $W" if rng.random() < 0.5 else line, rng)
