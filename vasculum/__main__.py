from vasculum.cli import main

main()
