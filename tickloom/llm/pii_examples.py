"""A small labelled table of personal data in running text. People, places and numbers are made up."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

MARKED = re.compile(r"\{(\w+) ([^{}]*)\}")

# {kind text} marks personal data. Lines without a mark show what is none.
EXAMPLES = """
Dear Mr. {name Paul Hartnell}, thank you for your letter of 3 May.
Dear Mrs {name Okafor}, your order has left our warehouse.
Dear Ms. {name Lena Brandt-Vogel}, we would like to invite you.
Please ask for Dr. {name Amira Haddad} at the front desk.
My name is {name Tomas Novak} and I live near the river.
My name is {name Grace O'Malley}.
Hello, my name is {name Ravi Menon}, nice to meet you.
Name: {name Carla Fuentes}
Name: {name Ji-woo Park}
Patient name: {name Henrik Solberg} was seen on Monday.
Contact: {name Martha Quill}, office 14
The form was signed by Mr. {name J. Whitlock} in March.
Sincerely, {name Daniel Ferreira}
Regards, {name Nadia Petrova}
Mr. {name Osei} and Mrs. {name Lindqvist} attended the meeting.
Herr {name Jonas Keller} hat den Vertrag gekündigt.
Frau {name Ingrid Baumann} wohnt seit 1998 in der Stadt.
Señor {name Luis Ortega} llegó tarde.
Señora {name Pilar Reyes}, gracias por su mensaje.
Madame {name Claire Dubois} est partie hier.
Monsieur {name Hugo Lambert}, merci pour votre lettre.
Address: {address 48 Larkspur Street}
Address: {address 9 Old Mill Road, Eastwick}
Send it to {address 1207 Juniper Avenue} before Friday.
She lives at {address 22 Harbour Lane} with two cats.
He lives at {address 310 Maple Drive}, near the school.
Our office moved to {address 5 Cobbler Square} last year.
Deliver to {address 77 Quarry Road}, back door.
Ship to {address 640 Fenwick Avenue} by courier.
Adresse: {address Lindenstraße 14}
Er wohnt in der {address Gartenstraße 3} im ersten Stock.
The parcel for {address 18 Thistle Street} came back.
Call {tel (212) 555-0187} after six.
Call me at {tel 555-0142} tomorrow.
Phone: {tel 415-555-0133}
Phone: {tel (03) 5550 0199}
Tel. {tel 020 7946 0018}
Tel: {tel 030 5550 0147}
Telefon: {tel 0151 5550 0121}
Mobile: {tel 07700 900461}
Fax {tel 617-555-0170}
You can reach us on {tel 303.555.0155} during office hours.
Phone {tel 555 0116} or come by.
My number is {tel 702-555-0128} and I am at home all day.
Write to {mail ana (at) example (dot) org} for details.
Write to {mail sales [at] example [dot] com} today.
Email: {mail bjorn at example dot net}
Email {mail help (at) example.com} if it breaks.
Mail: {mail info[at]example.org}
E-mail: {mail k.tan(at)example.com}
IBAN {account DE00 1234 5678 9012 3456 00}
IBAN: {account GB00 ABCD 1234 5678 9012 34}
IBAN: {account FR0012345678901234567890123}
Pay to account {account NL00 ABCD 0123 4567 89} within ten days.
Account number: {account 0012345678}
Account number {account 88-1234-567} was closed.
SSN: {account 000-12-3456}
SSN {account 000-45-6789} is on file.
Social security number: {account 000-98-7654}
Passport number: {account X00012345}
Passport {account C0004567} expires soon.
The committee met in May and approved the budget of 1998.
In 2014 the river rose by 3.5 metres, more than ever before.
Chapter 12 describes the method; see also Table 4.
He scored 24 points in 36 minutes.
The ship left on 12 March 1887 with 340 people.
The sum was 1,250,000 in 2003 and 1,310,500 in 2004.
Version 2.0.14 fixes the error in line 230.
It costs 45.00 a month, or 480 a year.
The train leaves at 14:35 from platform 7.
Between 1990 and 1995 prices doubled.
Of the 512 trees, 48 were felled.
The. Of in and. They went home.
Then It Rained, and The Road was closed.
Spring came late. Nobody minded. Birds sang.
The Council of the City opened the Museum in June.
Winter Street was quiet. The Avenue was empty.
Old roads lead to old towns. This one led to the Lake.
Nothing was said about the name of the place.
The name was forgotten long ago, like the Tower.
Please call again. The line is busy.
We write to you. You write to us.
Write the number 7 on the board, then 8, then 9.
The account of the journey fills 300 pages.
The address was long and boring, said the Mayor.
Dear friends, the summer is over.
Dear reader, this is the last page.
He looked at the sea. She looked at the dot on the map.
Regards to all of you. See you soon.
Phone calls are not allowed in the Reading Room.
Das Haus ist alt. Der Garten auch. Im Jahr 1950 war alles neu.
Die Stadt und der Fluss. Viele Leute waren da.
La casa de la playa. El perro y la Luna. En 1970 nada.
Los barcos del puerto. Todo bien. Las 24 horas del día.
La maison sur la colline. Les oiseaux de Paris. En 1985 il pleuvait.
Le train de 8 heures. Une belle ville. Des gens partout.
price 12 | stock 40 | code 7781 | total 480
for i in range(10): print(i, x[i] + 1)
if (a > 0) { return a - 1; }
id=1043 status=200 time=35ms path=/index.html
0.12 0.55 0.98 1.24 3.20
1 2 3 4 5 6 7 8 9 10 11 12
See https://example.org/page/12 for the full list.
ISBN 978-0-00-000000-2, second edition, 2001.
By. Night. Erin. Of the. Stone. In a. House. And. So. On.
The. Was. Tree. Light. Here in the. Onward. Then. It was.
Rain. More rain. Mud. No Sun. Very Cold. Wet Feet. Home.
BUY NOW!! ONLY TODAY!! BEST PRICE!! CLICK HERE!! DO NOT WAIT!! FREE GIFT!!
great%%% stuff### here*** is$$$ more%%% of,&&& the*** same.### Again$$$ and%%% again.***
more*** noise$$$ at&&& the%%% end### of.*** Lines$$$ like%%% these,### with*** marks&&& in%%% them
Na Na Na Na Na Na Na hey hey hey So So So So So it goes goes goes
Ho Ho Ho Ho Ho Ho Ho said the man man man man
It It It It It It It It was was was was. Er. Der. Der Der Der Der
GNU General Public License, Version 3
Licensed under the Apache License, Version 2.0, January 2004
und 40 Jahre | oder 12 | mit 7 | Haus | 120 | auf 3
| one | two | 3 | Four | five | 61 | Seven | eight |
The key 4821907755120931 opened nothing 7710293847561029 at all.
""".strip().splitlines()


def unmark(line: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text of a marked line and its spans (kind, start, end)."""
    text, spans, at = "", [], 0
    for m in MARKED.finditer(line):
        text += line[at:m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, at = text + m[2], m.end()
    return text + line[at:], spans


def labelled(spark: SparkSession) -> DataFrame:
    """The examples as ``text`` and ``spans``."""
    return spark.createDataFrame([unmark(line) for line in EXAMPLES],
                                 "text string, spans array<struct<kind:string,start:int,end:int>>")
