from cinelink.cli import main

main()
