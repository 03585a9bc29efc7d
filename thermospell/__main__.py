from thermospell.cli import main

main()
