"""Public licence notices to look for: each licence with the notices that name or grant it.

Most texts only name their licence in a sentence of their own, so each name in
``NAMES`` is also looked for behind the usual verbs ("distributed under the ...").
"""

import re


def _gnu(name: str, version: str, dated: str) -> list[str]:
    """The notice that the GNU licences ask for in source files, the short form of it, and the title of the full text."""
    return [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
        f"licensed under the GNU {name}, version {version}",
        f"GNU {name} Version {version}, {dated}",
    ]


def _creative_commons(code: str, name: str, version: str) -> list[str]:
    """Short notices by code and by name, and the title of the full text."""
    return [
        f"Licensed under CC {code} {version}",
        f"licensed under a Creative Commons {name} {version} International License",
        f"Creative Commons {name} {version} International Public License",
    ]


def _named(names: list[str]) -> list[str]:
    """The ways in which a sentence puts a work under a licence of these names, in at least five words each."""
    notices = []
    for name in names:
        for verb in ("licensed", "distributed", "released", "available", "provided", "published"):
            notice = f"{verb} under the {name}"
            notices.append(notice if len(re.findall(r"\w+", notice)) >= 5 else f"is {notice}")
            notices.append(f"{verb} under the terms of the {name}")
        if len(re.findall(r"\w+", name)) > 1:
            notices += [f"is licensed under {name}", f"is released under {name}"]
    return notices


def _gnu_names(name: str, short: str, version: str) -> list[str]:
    return [
        f"GNU {name} v{version}", f"GNU {name} version {version}", f"GNU {short} version {version}", f"GNU {short} v{version}",
        f"{short} v{version}", f"{short} version {version}", f"{short}v{version}", f"{short}-{version}", f"{short} {version}",
    ]


# The names that everyday notices use.
NAMES = {
    "AGPL-3.0": _gnu_names("Affero General Public License", "AGPL", "3"),
    "Apache-2.0": ["Apache License 2.0", "Apache License Version 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache-2.0", "Apache 2 License"],
    "BSD": ["BSD License", "BSD 3-Clause", "3-Clause BSD", "BSD 2-Clause", "2-Clause BSD", "New BSD License", "Modified BSD License", "Simplified BSD License", "BSD-style license"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 license"],
    "GPL-2.0": _gnu_names("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_names("General Public License", "GPL", "3"),
    "ISC": ["ISC License"],
    "LGPL-2.1": _gnu_names("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_names("Lesser General Public License", "LGPL", "3"),
    "MIT": ["MIT License", "MIT/X11 License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0 license"],
    "Unlicense": ["Unlicense"],
}

GRANTS = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution", "4.0"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial", "4.0"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike", "4.0"),
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Creative Commons CC0 1.0 Universal",
    ],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        *_gnu("General Public License", "3", "29 June 2007"),
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": [
        "Released under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

LICENSE_NOTICES = {name: [*notices, *_named(NAMES[name])] for name, notices in GRANTS.items()}
