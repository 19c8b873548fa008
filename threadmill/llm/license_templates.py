"""Templates for common license texts and notices, in the markup defined by `templates`.

Labels are lowercase SPDX identifiers. The text is taken from the published licenses.
"""


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _any_of(pattern: str) -> str:
    return f'<<var;name="wording";match="{pattern}">>'


_NAME = _any_of(".{1,12}")
_LICENSE = _any_of("license|licence")
_UNDER = (
    f"{_any_of('licensed|licenced|released|distributed|published|provided|available')} under"
    f" {_optional('the terms of')} {_any_of('the|a|')}"
)
_SPDX_PREFIX = "SPDX-License-Identifier:"

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice {_optional("(including the next paragraph)")} shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
FOR A PARTICULAR PURPOSE AND {_any_of("noninfringement|non-infringement")}. IN NO EVENT SHALL
{_NAME} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_NAME} DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_optional("1.")} Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer.
{_optional("2.")} Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_optional("3.")} Neither the name of {_NAME} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_NAME} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED.
"""


def _gnu_notices(label: str, variant: str, version: str) -> list[tuple[str, str]]:
    name = f"GNU {variant} General Public {_LICENSE}"
    return [
        (label, f"{_UNDER} {name} {_any_of(f'version {version}|v{version}')}"),
        (
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published"
            f" by the Free Software Foundation, {_optional('either')} version {version}",
        ),
    ]


def _creative_commons(code: str, name: str) -> tuple[str, str]:
    return (
        f"cc-{code}-4.0",
        f"{_UNDER} {_any_of(f'CC {code}|Creative Commons {name}')} 4.0",
    )


_WORDINGS = [
    ("mit", _MIT),
    ("mit", f"{_UNDER} MIT {_LICENSE}"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("apache-2.0", f"{_UNDER} Apache {_LICENSE} {_any_of('version 2.0|v2.0|2.0')}"),
    (
        "mpl-2.0",
        "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *_gnu_notices("gpl-2.0", "", "2"),
    *_gnu_notices("gpl-3.0", "", "3"),
    *_gnu_notices("lgpl-2.1", "Lesser", "2.1"),
    *_gnu_notices("lgpl-3.0", "Lesser", "3"),
    *_gnu_notices("agpl-3.0", "Affero", "3"),
    _creative_commons("by", "Attribution"),
    _creative_commons("by-sa", "Attribution-ShareAlike"),
    _creative_commons("by-nd", "Attribution-NoDerivatives"),
    _creative_commons("by-nc", "Attribution-NonCommercial"),
    _creative_commons("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

LICENSE_TEMPLATES = (
    *_WORDINGS,
    *((label, f"{_SPDX_PREFIX} {label}") for label in dict(_WORDINGS)),
    ("all-rights-reserved", f"{_optional(f'Copyright {_NAME}')} All rights reserved."),
)
