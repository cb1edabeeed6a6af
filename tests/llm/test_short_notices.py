"""License notices of a few words."""

from poststream.llm.license_scan import NOTICES, Scanner


def test_short_notices_are_found_with_a_changed_word():
    scanner = Scanner(NOTICES)
    for text, name in (("Released under MIT License", "MIT"), ("Licensed under the CC BY 4.0", "CC-BY-4.0"), ("Licensed by CC BY-NC 4.0", "CC-BY-NC-4.0")):
        assert [m["license"] for m in scanner.scan(f"Some text. {text}. More text.")] == [name]
    assert scanner.scan("Released under the Zlib License") == []


def test_licenses_of_one_family_are_told_apart():
    head = ("Copyright (c) 2020, Somebody\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
            "the following conditions are met:\n* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution.\n")
    third = ("* Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
             "this software without specific prior written permission.\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."
    free = "{} is free software{} you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n * the Free Software Foundation{} either version {} of the License, or any later version."
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    texts = {
        "BSD-2-Clause": [head + end], "BSD-3-Clause": [head + third + end],
        "ISC": [f"{isc}, provided that the above copyright notice and this permission notice appear in all copies."], "0BSD": [f"{isc}."],
        "GPL-2.0": [free.format("This program", ";", "", ";", 2), "It is licensed under the GNU General Public License, version 2."],
        "GPL-3.0": [free.format("This program", ":", "", ",", 3), "It is licensed under the GNU General Public License, version 3."],
        "LGPL-2.1": [free.format("This library", ";", "Lesser ", ";", 2.1)], "LGPL-3.0": [free.format("This program", ":", "Lesser ", ",", 3)],
        "AGPL-3.0": [free.format("This program", ":", "Affero ", ",", 3), "It is licensed under the GNU Affero General Public License, version 3."]}
    scanner = Scanner(NOTICES)
    assert {name: [[m["license"] for m in scanner.scan(t)] for t in some] for name, some in texts.items()} == {
        name: [[name] for _ in some] for name, some in texts.items()}
