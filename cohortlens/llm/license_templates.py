"""License texts that the license scan looks for: notices, and the names that short statements use.

Braces in a notice mark the words that tell its license from others; a text must hold all of them.
"""

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {{{}}} Public "
    "License as published by the Free Software Foundation, either {{{}}} of the License"
)

TEMPLATES = {
    "MIT": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
        "The above copyright notice and this permission notice (including the next paragraph) shall be included in all "
        "copies or substantial portions of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ],
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL-2.0": [_GNU.format("GNU General", "version 2")],
    "GPL-3.0": [_GNU.format("GNU General", "version 3")],
    "LGPL-2.0": [_GNU.format("GNU Library General", "version 2")],
    "LGPL-2.1": [_GNU.format("GNU Lesser General", "version 2.1")],
    "LGPL-3.0": [_GNU.format("GNU Lesser General", "version 3")],
    "AGPL-3.0": [_GNU.format("GNU Affero General", "version 3")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, {v. 2.0}. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
}


def _gnu(name: str, short: str, version: str) -> list[str]:
    after = [f"{w} {version}" for w in ("version", "v")] + [f"v{version}", version]
    names = [f"gnu {name} public license", f"{name} public license", f"gnu {short}", short]
    return [f"{n} {v}" for n in names for v in after] + [f"{short}v{version}", f"gnu {short}v{version}"]


def _creative_commons(short: str, long: str) -> list[str]:
    names = [f"cc {short} 4 0", f"creative commons {long} 4 0", f"creative commons {short} 4 0"]
    return names + [f"{n} international{end}" for n in names for end in ("", " license")]


# In lower case and without punctuation.
NAMES = {
    "MIT": ["mit license", "mit licence", "mit", "expat license"],
    "Apache-2.0": [
        f"{name} {version}"
        for name in ("apache license", "apache software license", "apache", "asl")
        for version in ("version 2 0", "version 2", "v 2 0", "v2 0", "v2", "2 0", "2")
    ],
    "GPL-2.0": _gnu("general", "gpl", "2"),
    "GPL-3.0": _gnu("general", "gpl", "3"),
    "LGPL-2.0": _gnu("library general", "lgpl", "2") + _gnu("lesser general", "lgpl", "2"),
    "LGPL-2.1": _gnu("lesser general", "lgpl", "2 1"),
    "LGPL-3.0": _gnu("lesser general", "lgpl", "3"),
    "AGPL-3.0": _gnu("affero general", "agpl", "3"),
    "MPL-2.0": [
        f"{name} {version}"
        for name in ("mozilla public license", "mpl")
        for version in ("version 2 0", "v 2 0", "v2 0", "2 0", "version 2", "2")
    ],
    "ISC": ["isc license", "isc"],
    "Unlicense": ["unlicense"],
    "BSD": ["bsd license", "bsd"]
    + [f"{n} clause bsd license" for n in ("2", "3", "two", "three")]
    + [f"bsd {n} clause{end}" for n in ("2", "3") for end in (" license", "")],
    "CC-BY-4.0": _creative_commons("by", "attribution"),
    "CC-BY-NC-4.0": _creative_commons("by nc", "attribution noncommercial"),
    "CC-BY-SA-4.0": _creative_commons("by sa", "attribution sharealike"),
    "CC-BY-ND-4.0": _creative_commons("by nd", "attribution noderivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("by nc sa", "attribution noncommercial sharealike"),
    "CC-BY-NC-ND-4.0": _creative_commons("by nc nd", "attribution noncommercial noderivatives"),
    "CC0-1.0": ["cc0 1 0", "cc0"],
}
